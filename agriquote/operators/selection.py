"""Dashboard figures over a selection of the panel.

A commodity's rows are ordered by date, then by ``price_id``. Row
positions come from :func:`agriquote.functions.ordering.positions`, so a
series holding most of the data is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agriquote.functions.ordering import id_bucket, positions, ranked
from agriquote.functions.rounding import cents, mean_from_cents

# Rows per block of the trailing-window computation. Each block also gets
# the n - 1 rows before it, so every frame is complete inside one block.
WINDOW_BLOCK_ROWS = 1 << 17


def selection_kpis(selection: DataFrame) -> DataFrame:
    """Row count, exact distinct commodities and the unrounded mean price."""
    return selection.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("commodity").alias("commodities"),
        F.try_divide(F.sum(cents(F.col("price"))).cast("double"),
                     F.count("price") * F.lit(100.0)).alias("avg_price"))


def moving_average(selection: DataFrame, n: int = 30,
                   block_rows: int = WINDOW_BLOCK_ROWS) -> DataFrame:
    """Trailing mean of ``n`` rows per commodity; null unless all ``n`` rows
    of the frame exist and have a price.

    Rows are numbered per commodity, cut into blocks of ``block_rows`` and
    each block receives copies of the ``n - 1`` rows before it; the window
    then runs per (commodity, block), so its partitions are bounded.
    """
    if block_rows < n:
        raise ValueError("block_rows must be at least n")
    numbered = positions(selection.withColumn("_idb", id_bucket("price_id")),
                         ["commodity"], ["price_date", "_idb"], ["price_id"])
    k = F.col("_pos") - 1
    in_halo_zone = k % block_rows >= block_rows - (n - 1)
    copies = F.explode(F.when(in_halo_zone, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    rows = (numbered.withColumn("_copy", copies)
                    .withColumn("_block", F.floor(k / block_rows) + F.col("_copy")))
    frame = (Window.partitionBy("commodity", "_block").orderBy("_pos")
                   .rowsBetween(-(n - 1), 0))
    c = cents(F.col("price"))
    return (rows.withColumn("_cnt", F.count(c).over(frame))
                .withColumn("_sum", F.sum(c).over(frame))
                .where(F.col("_copy") == 0)
                .select("price_id", "commodity", "price_date", "price",
                        F.when(F.col("_cnt") == n, F.col("_sum").cast("double") / F.lit(n * 100.0))
                         .alias("ma")))


def latest_price(selection: DataFrame) -> DataFrame:
    """Last non-null price per commodity (by date, then price_id)."""
    last = F.max(F.struct("price_date", "price_id", "price")).alias("_last")
    return (selection.where(F.col("price").isNotNull())
                     .groupBy("commodity").agg(last)
                     .select("commodity", F.col("_last.price_date").alias("price_date"),
                             F.col("_last.price").alias("price")))


def nth_latest_price(selection: DataFrame, n: int = 30) -> DataFrame:
    """The row ``n - 1`` steps before each commodity's last row, null prices
    counted; commodities with fewer than ``n`` rows are absent."""
    numbered = positions(selection.withColumn("_idb", id_bucket("price_id")),
                         ["commodity"], ["price_date", "_idb"], ["price_id"], with_size=True)
    return (numbered.where(F.col("_pos") == F.col("_size") - (n - 1))
                    .select("commodity", "price_date", "price"))


def basket_change(selection: DataFrame, n: int = 30) -> DataFrame:
    """Change of the unweighted basket mean from ``n`` rows back to the latest.

    current: mean of the latest prices; base: mean of the non-null n-th
    latest prices, so short series count only in current. The percentage
    is one exact division rounded half to even at 1 decimal; 0 for a zero
    base, null without a base, and no row for an empty selection.
    """
    cur = latest_price(selection).select(F.lit(True).alias("_cur"), "price")
    base = nth_latest_price(selection, n).select(F.lit(False).alias("_cur"), "price")
    c = cents(F.col("price"))
    any_row = selection.limit(1).select(F.lit(None).cast("boolean").alias("_cur"), F.lit(None).cast("decimal(10,2)").alias("price"))
    agg = cur.unionByName(base).unionByName(any_row).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("_cur"), c)).alias("sc"), F.count(F.when(F.col("_cur"), c)).alias("nc"),
        F.sum(F.when(~F.col("_cur"), c)).alias("sb"), F.count(F.when(~F.col("_cur"), c)).alias("nb"))
    sc, nc, sb, nb = (F.col(x).cast("double") for x in ("sc", "nc", "sb", "nb"))
    scaled = (sc * nb - sb * nc) * 1000.0 / (sb * nc)
    change = (F.when(F.col("nb") == 0, F.lit(None).cast("double"))
               .when(F.col("sb") == 0, F.lit(0.0))
               .otherwise(F.rint(scaled) / 10.0))
    return (agg.where(F.col("rows") > 0)
               .select(F.when(F.col("nc") > 0, mean_from_cents(F.col("sc"), F.col("nc"))).alias("current_price"),
                       F.when(F.col("nb") > 0, mean_from_cents(F.col("sb"), F.col("nb"))).alias("base_price"),
                       change.alias("change_pct")))


def top_volume(selection: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` by total volume; a commodity without volumes counts as 0."""
    return (selection.groupBy("commodity")
                     .agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("decimal(25,2)").alias("total_volume"))
                     .orderBy(F.col("total_volume").desc(), "commodity")
                     .limit(k))


def average_price_ranking(selection: DataFrame) -> DataFrame:
    """Unrounded mean price per commodity, ranked lowest first (nulls last)."""
    means = (selection.groupBy("commodity")
                      .agg(F.try_divide(F.sum(cents(F.col("price"))).cast("double"),
                                        F.count("price") * F.lit(100.0)).alias("avg_price")))
    return (ranked(means, [F.col("avg_price").asc_nulls_last(), "commodity"], "position")
            .withColumn("position", F.col("position").cast("int")))


def price_series(selection: DataFrame, limit: int | None = None) -> DataFrame:
    """Prices in chart order with ``seq``, the 1-based position by date,
    commodity and price_id; ``limit`` keeps the first rows only."""
    numbered = positions(selection.withColumn("_idb", id_bucket("price_id")),
                         [], ["price_date", "commodity", "_idb"], ["price_id"])
    out = numbered.select(F.col("_pos").cast("bigint").alias("seq"), "price_id", "commodity",
                          "price_date", "price")
    return out.where(F.col("seq") <= limit) if limit is not None else out
