"""Jobs over the landed raw quote lines of a folder (``raw_quotes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriquote.functions.partitions import in_even_parts_to_group
from agriquote.operators import cleaning, comparison, versions, warehouse
from agriquote.operators.panel import distinct_members
from agriquote.plans import etl
from agriquote.session import new_work_dir
from agriquote.tables import read_table


def raw_of(spark: SparkSession, root: str, row_ids: bool = False) -> DataFrame:
    """The landed raw lines of a folder, with a scan-time row id if ``row_ids``."""
    raw = read_table(spark, root, "raw_quotes")
    return etl.capture_row_ids(raw) if row_ids else raw


def run_normalize_names(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_names(raw_of(spark, root)).select("file_path", "line_no", "commodity")


def run_coerce_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.coerce_dates(raw_of(spark, root)).select("file_path", "line_no", "price_date")


def run_coerce_numbers(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.coerce_numbers(raw_of(spark, root)).select("file_path", "line_no", "price", "volume")


def run_assign_region(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.assign_region(raw_of(spark, root)).select("file_path", "line_no", "region")


def run_drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return (cleaning.drop_incomplete(cleaning.parse_quotes(raw_of(spark, root)))
            .select("file_path", "line_no", "commodity", "ticker", "price_date", "price",
                    "volume", "source"))


def run_dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First complete row per (commodity, day): the completeness test runs
    inside the keep-first aggregate, so every value is parsed once."""
    parsed = in_even_parts_to_group(cleaning.parse_quotes(raw_of(spark, root)), "commodity", "price_date")
    return (cleaning.first_complete(parsed)
            .select("commodity", "price_date", "file_path", "line_no", "ticker", "price",
                    "volume", "source"))


def run_flag_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return (cleaning.clean_quotes(raw_of(spark, root))
            .select("commodity", "price_date", "price", "is_anomaly"))


def run_clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Clean every raw line and save the processed snapshot of the run."""
    snap, _ = etl.clean_and_snapshot(spark, raw_of(spark, root), new_work_dir(spark, "processed"))
    return snap


def run_processed_parquet_write(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "processed")
    path = etl.write_processed_snapshot(cleaning.clean_prices(raw_of(spark, root)), out, "2024-12-31")
    return spark.read.parquet(path)


def run_distinct_members(spark: SparkSession, root: str) -> DataFrame:
    return distinct_members(cleaning.clean_prices(raw_of(spark, root)), ["commodity", "ticker"])


def run_conform_fact(spark: SparkSession, root: str) -> DataFrame:
    return (warehouse.conform_fact(cleaning.clean_prices(raw_of(spark, root)))
            .select("commodity", "price_date", "price", "volume", "source"))


def run_resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    clean = cleaning.clean_prices(raw_of(spark, root))
    return (warehouse.resolve_keys(clean, read_table(spark, root, "commodity_dim"),
                                   read_table(spark, root, "region_dim"))
            .select("commodity", "price_date", "commodity_id", "region_id"))


def run_new_facts(spark: SparkSession, root: str) -> DataFrame:
    # The batch is read twice: for its range of dates, then for its rows.
    staging = new_work_dir(spark, "cleaned-quotes")
    cleaning.clean_prices(raw_of(spark, root)).write.parquet(staging)
    batch = warehouse.keyed_batch(spark.read.parquet(staging), read_table(spark, root, "commodity_dim"),
                                  read_table(spark, root, "region_dim"))
    return (warehouse.new_facts(batch, read_table(spark, root, "price_facts"))
            .select("commodity", "commodity_id", "region_id", "price_date", "price",
                    "volume", "source"))


def run_quote_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines with reasons, written beside a processed snapshot."""
    path = etl.write_quarantine(raw_of(spark, root, row_ids=True), new_work_dir(spark, "processed"))
    return spark.read.parquet(path)


def run_price_revisions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.price_revisions(cleaning.parse_quotes(raw_of(spark, root)))


def run_etl_audit(spark: SparkSession, root: str) -> DataFrame:
    return etl.audit(raw_of(spark, root), read_table(spark, root, "commodity_dim"),
                     read_table(spark, root, "region_dim"), read_table(spark, root, "price_facts"))


def run_late_quote_backfill(spark: SparkSession, root: str) -> DataFrame:
    clean = cleaning.clean_quotes(raw_of(spark, root))
    return etl.late_quotes(clean, read_table(spark, root, "commodity_dim"),
                           read_table(spark, root, "region_dim"),
                           read_table(spark, root, "price_facts"))


def run_price_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every quote, from all snapshots."""
    return versions.price_versions(versions.collected_prices(cleaning.parse_quotes(raw_of(spark, root))))


def run_source_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return comparison.source_disagreement(cleaning.parse_quotes(raw_of(spark, root)))
