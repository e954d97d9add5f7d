"""Days and periods with favourable selling prices, to support hedging.

A day is judged only by prices before it, so a judgement made once never
changes when later prices arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agriquote.functions.rounding import cents


def daily_prices(panel: DataFrame, group: tuple[str, ...] = ("commodity",)) -> DataFrame:
    """One price per group and day: that of the smallest ``price_id`` with a price.

    Regions and repeated facts collapse map-side, so what follows holds at most
    one row per calendar day of a series.
    """
    first = F.min(F.struct("price_id", "price"))
    return (panel.where(F.col("price").isNotNull())
                 .groupBy(*group, "price_date").agg(first["price"].alias("price")))


def sorted_quantile(values: F.Column, level: float) -> F.Column:
    """Linearly interpolated quantile of an ascending array; null for an empty one."""
    at = F.when(F.size(values) > 0, (F.size(values) - 1) * F.lit(level))
    below = F.try_element_at(values, F.floor(at).cast("int") + 1)
    above = F.try_element_at(values, F.ceil(at).cast("int") + 1)
    return below + (at - F.floor(at)) * (above - below)


def favourable_days(daily: DataFrame, days: int = 365, level: float = 0.75) -> DataFrame:
    """Add ``favourable`` to one price per commodity and day.

    True when the price lies strictly above the ``level`` quantile of the
    commodity's prices of the ``days`` days before. The quantile is exact and
    interpolates linearly between whole cents. A series is not judged before it
    is ``days`` days old, nor on a day without any price in the days before.
    """
    series = Window.partitionBy("commodity").orderBy("_day")
    before = series.rangeBetween(-days, -1)
    first_day = F.min("_day").over(series)
    # Sorting the few prices in reach takes a third of the time of a sliding percentile().
    judged = (daily.withColumn("_day", F.unix_date("price_date"))
                   .withColumn("_old", F.col("_day") >= first_day + days)
                   .withColumn("_year", F.sort_array(F.collect_list(cents(F.col("price"))).over(before))))
    favourable = F.col("_old") & (cents(F.col("price")) > sorted_quantile(F.col("_year"), level))
    return judged.select(*daily.columns, F.coalesce(favourable, F.lit(False)).alias("favourable"))


def hedge_windows(daily: DataFrame, days: int = 365, level: float = 0.75) -> DataFrame:
    """Longest runs of favourable days, with the best price of each.

    Only a priced day that is not favourable ends a run; days without a price
    don't. The best day is the earliest with the highest price.
    """
    series = Window.partitionBy("commodity").orderBy("price_date")
    best = F.min(F.struct((-F.col("price")).alias("less"), "price_date", "price"))
    return (favourable_days(daily, days, level)
            .withColumn("_run", F.count_if(~F.col("favourable")).over(series))
            .where("favourable").groupBy("commodity", "_run")
            .agg(F.min("price_date").alias("start_date"), F.max("price_date").alias("end_date"),
                 F.count(F.lit(1)).alias("days"), best.alias("_best"))
            .select("commodity", "start_date", "end_date", "days",
                    F.col("_best.price").alias("best_price"), F.col("_best.price_date").alias("best_date")))
