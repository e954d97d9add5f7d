"""Cleaning raw quote lines into one typed, flagged row per commodity and day.

The steps run in this order: normalise names, parse dates and numbers,
assign the region, drop incomplete rows, keep the first row per
(commodity, day) in landing order, flag anomalies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agriquote.functions.partitions import in_even_parts_to_group
from agriquote.functions.rounding import half_even
from agriquote.functions.text import normalize_name, parse_iso_date, parse_plain_number
from agriquote.schemas import DEFAULT_REGION

# Landing order: the snapshot file, then the line in it.
LANDING_ORDER = ["file_path", "line_no"]

PROCESSED_COLUMNS = ["commodity", "ticker", "region", "price_date", "price",
                     "volume", "is_anomaly", "source"]


def capture_order(df: DataFrame) -> DataFrame:
    """Make sure the landing-order columns exist.

    Scanned snapshots carry ``file_path`` and ``line_no``. Batches built in
    memory lack them; their row order is captured once here, before any
    shuffle, as a line number within one unnamed batch.
    """
    if all(c in df.columns for c in LANDING_ORDER):
        return df
    return (df.withColumn("file_path", F.lit("").cast("string"))
              .withColumn("line_no", F.monotonically_increasing_id()))


def normalize_names(df: DataFrame, col: str = "commodity") -> DataFrame:
    """Outer Unicode white space stripped, lower-cased, accents kept."""
    return df.withColumn(col, normalize_name(col))


def coerce_dates(df: DataFrame, col: str = "price_date") -> DataFrame:
    """The first ten characters as a real ``yyyy-MM-dd`` date, else null."""
    return df.withColumn(col, parse_iso_date(col))


def coerce_numbers(df: DataFrame, price_col: str = "raw_price") -> DataFrame:
    """``price`` from the raw price text (half-even to 4 decimals) and
    ``volume`` unrounded; text that is not a plain number becomes null."""
    # Rounding names its value three times; as a column of its own it is parsed once.
    out = df.withColumn("price", parse_plain_number(price_col)).withColumn("price", half_even(F.col("price"), 4))
    if "volume" in df.columns:
        out = out.withColumn("volume", parse_plain_number("volume"))
    else:
        out = out.withColumn("volume", F.lit(None).cast("double"))
    return out.drop(price_col) if price_col != "price" else out


def assign_region(df: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """One market region on every row, overwriting any existing value."""
    return df.withColumn("region", F.lit(region))


def parse_quotes(raw: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Normalise, parse and assign the region; no row is dropped."""
    return assign_region(coerce_numbers(coerce_dates(normalize_names(capture_order(raw)))), region)


def incomplete(df: DataFrame) -> F.Column:
    """True for rows lacking a date, a price or a commodity name."""
    return (F.col("price_date").isNull() | F.col("price").isNull()
            | F.col("commodity").isNull())


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with a date, a price and a name; the empty name counts."""
    return df.where(~incomplete(df))


def dedup_keep_first(df: DataFrame, key: tuple[str, ...] = ("commodity", "price_date"),
                     order: tuple[str, ...] = tuple(LANDING_ORDER),
                     keep: F.Column | None = None, count_as: str | None = None,
                     also: dict[str, F.Column] | None = None) -> DataFrame:
    """The first row per key in landing order.

    Expressed as ``min(struct(order..., rest...))`` per key, so Spark
    combines map-side before the shuffle: each snapshot repeats most of the
    history, and only one candidate per key and task crosses the network.
    Identical repeated lines compare equal and collapse to one row.

    With ``keep``, only rows meeting it compete and keys without such a row
    vanish; the condition is evaluated inside the aggregate, once per row,
    instead of in a filter that would parse every value a second time.
    ``count_as`` adds the number of competing rows per key under that name, and
    ``also`` further aggregates by name.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    row = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    more = dict(also or {})
    if count_as:
        more[count_as] = F.count(F.lit(1)) if keep is None else F.count_if(keep)
    out = df.groupBy(*key).agg(F.min(row if keep is None else F.when(keep, row)).alias("_first"),
                               *[agg.alias(name) for name, agg in more.items()])
    if keep is not None:
        out = out.where(F.col("_first").isNotNull())
    return out.select(*key, *[F.col("_first." + c).alias(c) for c in [*order, *rest]],
                      *more)


def first_complete(parsed: DataFrame, count_as: str | None = None) -> DataFrame:
    """Drop incomplete rows and keep the first per (commodity, day), in one
    aggregate; ``count_as`` also counts the complete rows of each key."""
    return dedup_keep_first(parsed, keep=~incomplete(parsed), count_as=count_as)


def flag_anomalies(df: DataFrame, k: float = 3.0, group: str = "commodity") -> DataFrame:
    """``is_anomaly``: negative, or strictly beyond mean +- k sample deviations.

    Runs on deduplicated rows (one per commodity and day), so the per-group
    window holds at most one row per calendar day of a series. A constant
    series, as one of a single row, is flagged only when negative; the flag
    is never null.
    """
    w = Window.partitionBy(group)
    price = F.col("price")
    mean, sd = F.avg(price).over(w), F.stddev_samp(price).over(w)
    varies = F.min(price).over(w) < F.max(price).over(w)
    flag = (price < 0) | (varies & ((price > mean + F.lit(k) * sd) | (price < mean - F.lit(k) * sd)))
    return df.withColumn("is_anomaly", F.coalesce(flag, F.lit(False)))


def clean_quotes(raw: DataFrame, region: str = DEFAULT_REGION, k: float = 3.0) -> DataFrame:
    """All cleaning steps; keeps the landing columns of the kept row."""
    parsed = in_even_parts_to_group(parse_quotes(raw, region), "commodity", "price_date")
    return flag_anomalies(first_complete(parsed), k)


def clean_prices(raw: DataFrame, region: str = DEFAULT_REGION, k: float = 3.0) -> DataFrame:
    """The processed layer: one typed, flagged row per commodity and day."""
    out = clean_quotes(raw, region, k)
    if "source" not in out.columns:
        out = out.withColumn("source", F.lit(None).cast("string"))
    if "ticker" not in out.columns:
        out = out.withColumn("ticker", F.lit(None).cast("string"))
    return out.select(*PROCESSED_COLUMNS)


def quarantine_reasons(parsed: DataFrame, seq: str = "_seq") -> DataFrame:
    """Every parsed row the cleaning drops, with the first reason that applies.

    ``seq`` tells repeated copies of one line apart (a row id captured at
    the scan). The surviving row of each (commodity, day) is the smallest
    (file_path, line_no, seq) among complete rows - one map-side combined
    aggregate - and every row is matched to it by a left join (adaptive
    execution splits a key holding many copies); complete rows that are
    not the survivor are duplicates. No key's rows are sorted in one task.
    """
    key = ["commodity", "price_date"]
    complete = ~incomplete(parsed)
    row_id = F.struct(*[F.col(c) for c in LANDING_ORDER], F.col(seq))
    survivors = parsed.groupBy(*key).agg(F.min(F.when(complete, row_id)).alias("_k"))
    reason = (F.when(F.col("price_date").isNull(), "missing_date")
               .when(F.col("price").isNull(), "missing_price")
               .when(F.col("commodity").isNull(), "missing_commodity")
               .when(row_id != F.col("_k"), "duplicate"))
    return (parsed.join(survivors, key, "left")
                  .withColumn("reason", reason)
                  .where(F.col("reason").isNotNull())
                  .drop("_k"))


def price_revisions(parsed: DataFrame) -> DataFrame:
    """Commodity-days whose price differs between snapshots.

    ``parsed`` holds parsed rows before deduplication; incomplete rows are
    left out inside the aggregate (each function sees only complete rows),
    so values are parsed once and no filter is evaluated separately. One
    aggregate, combined map-side.
    """
    ok = ~incomplete(parsed)

    def only(c):
        return F.when(ok, F.col(c))

    first = F.min(F.when(ok, F.struct(*[F.col(c) for c in LANDING_ORDER], F.col("price"))))
    return (parsed.groupBy("commodity", "price_date")
                  .agg(first["price"].alias("kept_price"),
                       F.count_if(ok).alias("n_rows"),
                       F.count_distinct(only("price")).alias("n_prices"),
                       F.min(only("price")).alias("min_price"),
                       F.max(only("price")).alias("max_price"),
                       F.min(only("file_path")).alias("first_file"),
                       F.max(only("file_path")).alias("last_file"))
                  .where(F.col("n_prices") > 1))
