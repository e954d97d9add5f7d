"""Monthly price statistics that add up to those of any longer period.

Counts, sums, extremes and quantile sketches of single months are stored; a
period's figures come from merging them, so prices are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agriquote.functions.rounding import cents, mean_from_cents

# Keeps the rank error of a merged sketch well below one percent.
SKETCH_SIZE = 2_000


def monthly_statistics(panel: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Count, sum, extremes and a quantile sketch of the prices per commodity and month."""
    price = cents(F.col("price"))
    return (panel.where(F.col("price").isNotNull())
                 .groupBy("commodity", F.trunc("price_date", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(price.cast("decimal(38,0)")).alias("sum_cents"),
                      F.min("price").alias("min"), F.max("price").alias("max"),
                      F.kll_sketch_agg_bigint(price, F.lit(sketch_size)).alias("sketch")))


def trailing_statistics(monthly: DataFrame, months: int = 12) -> DataFrame:
    """The price distribution of each commodity over every ``months`` months up to one with prices.

    Count, mean and extremes are exact. Quartiles are prices that occur, with a
    rank close to the true one; they are exact as long as a period has fewer prices
    than the sketches have room for.
    """
    number = F.year("month") * 12 + F.month("month")
    period = Window.partitionBy("commodity").orderBy("_number").rangeBetween(1 - months, 0)
    merged = monthly.withColumn("_number", number).select(
        "commodity", "month", F.sum("n").over(period).alias("n"), F.sum("sum_cents").over(period).alias("_sum"),
        F.min("min").over(period).alias("min"), F.max("max").over(period).alias("max"),
        F.kll_merge_agg_bigint("sketch").over(period).alias("_sketch"))

    def quantile(p: float) -> F.Column:
        return F.kll_sketch_get_quantile_bigint("_sketch", F.lit(p)) / F.lit(100.0)

    return merged.select("commodity", "month", "n", mean_from_cents(F.col("_sum"), F.col("n")).alias("mean"), "min", "max",
                         quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"))
