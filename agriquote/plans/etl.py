"""The daily load: clean raw quotes, snapshot them, extend the dimensions
and append only new facts.

Tables of a warehouse folder are Parquet datasets ``<root>/<name>.parquet``;
dimensions and facts are only ever appended to. Intermediate results that
must not be recomputed (the batch of new facts) are written to a staging
folder under the session's checkpoint root, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriquote.functions.joins import broadcast_if, row_bound
from agriquote.functions.partitions import in_even_parts_to_group
from agriquote.functions.text import parse_iso_date
from agriquote.operators import cleaning, warehouse
from agriquote.schemas import DEFAULT_REGION
from agriquote.session import new_work_dir
from agriquote.sources.raw_csv import raw_csv_scan
from agriquote.tables import read_table, table_path


# The raw text of the columns that parsing replaces.
RAW_TEXT_OF = {"price_date": "_raw_date", "commodity": "_raw_commodity", "raw_price": "_raw_price"}


@dataclass
class LoadReport:
    """Counts a daily run reports, from raw lines to inserted facts."""
    dropped_incomplete: int = 0
    anomalies: int = 0
    commodities_added: int = 0
    regions_added: int = 0
    facts_attempted: int = 0
    facts_inserted: int = 0
    extra: dict = field(default_factory=dict)


def _day(run_date: str | dt.date | None) -> str:
    return str(run_date or dt.date.today().isoformat())


def create_star_schema(spark: SparkSession, root: str) -> None:
    """Declare the star schema in a new warehouse folder: empty commodity
    and region dimensions and an empty fact table with their declared
    types. Existing tables are left untouched."""
    from agriquote.schemas import COMMODITY_DIM, PRICE_FACTS, REGION_DIM
    for name, schema in (("commodity_dim", COMMODITY_DIM), ("region_dim", REGION_DIM),
                         ("price_facts", PRICE_FACTS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(table_path(root, name))


def snapshot_path(processed_root: str, run_date: str | dt.date | None) -> str:
    return f"{processed_root.rstrip('/')}/run_date={_day(run_date)}"


def write_processed_snapshot(clean: DataFrame, processed_root: str,
                             run_date: str | dt.date | None = None) -> str:
    """Write the whole cleaned, flagged panel as the run date's snapshot;
    a rerun of the same date replaces it."""
    path = snapshot_path(processed_root, run_date)
    clean.write.mode("overwrite").parquet(path)
    return path


def counted_firsts(parsed: DataFrame) -> DataFrame:
    """The first complete line per commodity and day, with the number of
    complete lines behind it as ``_complete``."""
    return cleaning.first_complete(in_even_parts_to_group(parsed, "commodity", "price_date"), count_as="_complete")


def clean_and_snapshot(spark: SparkSession, raw: DataFrame, processed_root: str,
                       run_date: str | dt.date | None = None,
                       region: str = DEFAULT_REGION) -> tuple[DataFrame, LoadReport]:
    """Clean every raw line, write the processed snapshot, read it back.

    The raw lines are scanned and parsed once: the first complete row per
    key, with the number of complete rows behind it, is staged under the
    checkpoint root, and both the flagged snapshot and the report's counts
    (rows dropped for missing values, duplicates, anomalies) come from the
    staged table. Reading the snapshot back means the load stages never
    recompute the cleaning.
    """
    return _snapshot_parsed(spark, cleaning.parse_quotes(raw, region), processed_root, run_date)


def _snapshot_parsed(spark: SparkSession, parsed: DataFrame, processed_root: str,
                     run_date: str | dt.date | None) -> tuple[DataFrame, LoadReport]:
    staging = new_work_dir(spark, "staged-clean")
    counted_firsts(parsed).write.parquet(staging)
    staged = spark.read.parquet(staging)
    flagged = cleaning.flag_anomalies(staged.drop("_complete"))
    for c, kind in (("source", "string"), ("ticker", "string")):
        if c not in flagged.columns:
            flagged = flagged.withColumn(c, F.lit(None).cast(kind))
    path = write_processed_snapshot(flagged.select(*cleaning.PROCESSED_COLUMNS), processed_root, run_date)
    snap = spark.read.parquet(path)
    complete, kept = staged.agg(F.sum("_complete"), F.count(F.lit(1))).first()
    anomalies = snap.agg(F.count_if("is_anomaly")).first()[0]
    report = LoadReport(dropped_incomplete=int(parsed.count() - (complete or 0)), anomalies=int(anomalies))
    report.extra["duplicates_dropped"] = int((complete or 0) - kept)
    return snap, report


def stored_clean_prices(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Clean raw lines once and read the result back from the checkpoint root,
    for loads that go through the cleaned rows several times."""
    staging = new_work_dir(spark, "cleaned-quotes")
    cleaning.clean_prices(raw).write.parquet(staging)
    return spark.read.parquet(staging)


def quarantine(raw: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Every raw line the cleaning rejects, with its raw text and the reason.

    ``raw`` must carry ``_seq``, a row id captured at the scan (see
    :func:`capture_row_ids`), which tells exact repeats of a line apart.
    """
    return _rejected(cleaning.parse_quotes(_with_raw_text(raw), region))


def _with_raw_text(raw: DataFrame) -> DataFrame:
    return raw.withColumns({kept: F.col(c) for c, kept in RAW_TEXT_OF.items()})


def _rejected(parsed: DataFrame) -> DataFrame:
    return cleaning.quarantine_reasons(parsed).select(
        "file_path", "line_no", *[F.col(kept).alias(c) for c, kept in RAW_TEXT_OF.items()], "reason")


def capture_row_ids(raw: DataFrame) -> DataFrame:
    """Add ``_seq``, a row id taken right at the scan, before any shuffle.

    The id depends only on the file split and the row's place in it, so
    every re-read of the same files gives each row the same id.
    """
    return raw.withColumn("_seq", F.monotonically_increasing_id())


def write_quarantine(raw: DataFrame, processed_root: str,
                     run_date: str | dt.date | None = None) -> str:
    """Write the rejected lines into a folder next to the processed one, so
    that either reads as a table of its own."""
    return _write_rejected(quarantine(raw), processed_root, run_date)


def _write_rejected(rejected: DataFrame, processed_root: str, run_date: str | dt.date | None) -> str:
    path = f"{processed_root.rstrip('/')}-quarantine/run_date={_day(run_date)}"
    rejected.write.mode("overwrite").parquet(path)
    return path


def stored_parsed_lines(spark: SparkSession, raw: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Parse raw lines once and read them back from the checkpoint root, with
    their row ids and raw text, for a load that both keeps and rejects lines."""
    staging = new_work_dir(spark, "parsed-lines")
    cleaning.parse_quotes(_with_raw_text(capture_row_ids(raw)), region).write.parquet(staging)
    return spark.read.parquet(staging)


def _append(df: DataFrame, root: str, name: str) -> None:
    df.write.mode("append").parquet(table_path(root, name))


def append_new_commodities(spark: SparkSession, clean: DataFrame, root: str) -> int:
    """Append the cleaned names the commodity dimension lacks; existing rows
    never change. Returns the number of rows appended (0 on a rerun)."""
    cdim = read_table(spark, root, "commodity_dim")
    staging = new_work_dir(spark, "staged-commodities")
    warehouse.new_commodities(clean, cdim).write.parquet(staging)
    staged = spark.read.parquet(staging)
    n = warehouse.assert_no_violations(warehouse.new_commodity_violations(staged))
    if n:
        _append(staged, root, "commodity_dim")
    return n


def append_new_regions(spark: SparkSession, clean: DataFrame, root: str) -> int:
    """Append the cleaned region names the region dimension lacks."""
    rdim = read_table(spark, root, "region_dim")
    staging = new_work_dir(spark, "staged-regions")
    warehouse.new_regions(clean, rdim).write.parquet(staging)
    staged = spark.read.parquet(staging)
    n = warehouse.assert_no_violations(warehouse.new_region_violations(staged))
    if n:
        _append(staged, root, "region_dim")
    return n


def load_dimensions(spark: SparkSession, clean: DataFrame, root: str, report: LoadReport) -> None:
    """Append unseen commodities, then unseen regions."""
    report.commodities_added = append_new_commodities(spark, clean, root)
    report.regions_added = append_new_regions(spark, clean, root)


def plan_new_facts(spark: SparkSession, clean: DataFrame, root: str) -> DataFrame:
    """Cleaned rows, keyed by the stored dimensions, whose key is not stored."""
    cdim = read_table(spark, root, "commodity_dim")
    rdim = read_table(spark, root, "region_dim")
    facts = read_table(spark, root, "price_facts")
    return warehouse.new_facts(warehouse.keyed_batch(clean, cdim, rdim), facts)


def load_facts(spark: SparkSession, clean: DataFrame, root: str, report: LoadReport) -> DataFrame:
    """Stage the new facts, check them, then append them to the fact table.

    Returns the appended rows (with the commodity name) read from staging.
    """
    facts = read_table(spark, root, "price_facts")
    fresh = warehouse.number_new_facts(plan_new_facts(spark, clean, root), facts)
    staging = new_work_dir(spark, "staged-facts")
    fresh.write.parquet(staging)
    staged = spark.read.parquet(staging)
    report.facts_inserted = warehouse.assert_no_violations(warehouse.new_fact_violations(
        staged, read_table(spark, root, "commodity_dim"), read_table(spark, root, "region_dim")))
    report.facts_attempted = clean.count()
    if report.facts_inserted:
        _append(staged.select(*facts.columns), root, "price_facts")
    return staged


def etl_daily_run(spark: SparkSession, raw: DataFrame, root: str,
                  run_date: str | dt.date | None = None) -> tuple[DataFrame, LoadReport]:
    """Run the daily load into the warehouse folder ``root``.

    Steps: clean and snapshot (``<root>/processed``), set the rejected lines
    aside (``<root>/processed-quarantine``), append new
    commodities and regions, append facts whose key is new. Every step
    detects the work already done from the stored tables, so a rerun after
    a failure converges and a rerun after success appends nothing. Any
    failure raises.

    Returns the appended facts (commodity, ids, date, price, volume, source)
    and the report.
    """
    processed = f"{root.rstrip('/')}/processed"
    parsed = stored_parsed_lines(spark, raw)
    clean, report = _snapshot_parsed(spark, parsed.drop("_seq", *RAW_TEXT_OF.values()), processed, run_date)
    _write_rejected(_rejected(parsed), processed, run_date)
    load_dimensions(spark, clean, root, report)
    staged = load_facts(spark, clean, root, report)
    return staged.select("commodity", *warehouse.FACT_COLUMNS), report


def load_landed_files(spark: SparkSession, pattern: str, root: str,
                      run_date: str | dt.date | None = None) -> tuple[DataFrame, LoadReport]:
    """Clean and load every landed CSV file that matches ``pattern``.

    Creates the star schema where the warehouse folder lacks it, so it also
    rebuilds a warehouse from nothing. Loading the same files again adds no
    rows. Returns what :func:`etl_daily_run` does.
    """
    # The load goes through the lines several times; the files are parsed once.
    staging = new_work_dir(spark, "scanned-lines")
    raw_csv_scan(spark, pattern).write.parquet(staging)
    create_star_schema(spark, root)
    return etl_daily_run(spark, spark.read.parquet(staging), root, run_date)


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with the names its ids stand for."""
    return (read_table(spark, root, "price_facts")
            .join(read_table(spark, root, "commodity_dim").select("commodity_id", "commodity", "ticker"), "commodity_id", "left")
            .join(read_table(spark, root, "region_dim").select("region_id", "region"), "region_id", "left")
            .select("commodity", "ticker", "region", "price_date", "price", "volume", "source"))


def audit(raw: DataFrame, commodity_dim: DataFrame, region_dim: DataFrame,
          facts: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """The daily load's counts as (metric, value) rows.

    The lines are parsed once, into the first complete line per commodity and day
    with the number of complete lines behind it. All counts but those of files,
    lines and names come from there.

    ``facts_inserted`` counts what the load would append given the stored
    tables: the dimensions extended by their new members, then the
    anti-join.
    """
    spark, staging = raw.sparkSession, new_work_dir(raw.sparkSession, "audited-quotes")
    firsts = counted_firsts(cleaning.parse_quotes(raw, region))
    cleaning.flag_anomalies(firsts).write.parquet(staging)
    clean = spark.read.parquet(staging)
    landed = cleaning.normalize_names(raw).agg(F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("rows"),
                                               F.count_distinct("commodity").alias("names")).first()
    kept = clean.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_complete"), F.lit(0)).alias("complete"),
                     F.count_if("is_anomaly").alias("anomalies")).first()
    cdim = commodity_dim.unionByName(warehouse.new_commodities(clean, commodity_dim))
    rdim = region_dim.unionByName(warehouse.new_regions(clean, region_dim))
    counts = {
        "files": landed["files"], "raw_rows": landed["rows"], "raw_commodities": landed["names"],
        "dropped_incomplete": landed["rows"] - kept["complete"], "duplicates_dropped": kept["complete"] - kept["rows"],
        "clean_rows": kept["rows"], "anomalies": kept["anomalies"], "facts_attempted": kept["rows"],
        "facts_inserted": warehouse.new_facts(warehouse.keyed_batch(clean, cdim, rdim), facts).count()}
    per_commodity = clean.groupBy("commodity").agg(F.count(F.lit(1)).alias("value"))
    return spark.createDataFrame(list(counts.items()), "metric string, value long").unionByName(
        per_commodity.select(F.concat(F.lit("rows:"), F.col("commodity")).alias("metric"), "value"))


def late_quotes(clean: DataFrame, commodity_dim: DataFrame, region_dim: DataFrame,
                facts: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Cleaned quotes on or before the last stored fact day that the fact
    table lacks: what a load would backfill.

    ``clean`` must carry ``collected_on`` (see
    :func:`agriquote.operators.cleaning.clean_quotes`).
    """
    last_day = facts.agg(F.max("price_date")).scalar()
    cdim = commodity_dim.select("commodity_id", "commodity")
    rid = region_dim.where(F.col("region") == region).select("region_id")
    keyed = (clean.where(F.col("price_date") <= last_day)
                  .join(broadcast_if(cdim, row_bound(cdim)), "commodity", "left")
                  .withColumn("region_id", rid.agg(F.min("region_id")).scalar()))
    stored = facts.select(*warehouse.FACT_KEY).where(F.col("price_date") <= last_day)
    missing = keyed.join(stored, warehouse.FACT_KEY, "left_anti")
    return missing.select(
        "commodity", "price_date",
        F.round(F.col("price").cast("decimal(38,4)"), 2).cast("decimal(10,2)").alias("price"),
        parse_iso_date("collected_on").alias("collected_on"),
        F.col("commodity_id").isNotNull().alias("known"))
