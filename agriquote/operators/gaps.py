"""Market days on which a series has no price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def market_calendar(priced_days: DataFrame) -> DataFrame:
    """The days on which anything was priced, numbered from 1, each with its neighbours."""
    # One row per calendar day, whatever the number of series.
    in_order = Window.orderBy("price_date")
    return priced_days.select("price_date").distinct().select(
        "price_date", F.row_number().over(in_order).alias("market_day"),
        F.lag("price_date").over(in_order).alias("day_before"), F.lead("price_date").over(in_order).alias("day_after"))


def quote_gaps(panel: DataFrame) -> DataFrame:
    """Longest runs of successive market days that a commodity misses.

    A market day is one on which any commodity has a price. Gaps lie between two
    priced days of a commodity, or between its last one and the last market day
    (``ongoing``), so neighbouring day numbers find them without listing every
    missed day. Days before a commodity's first price are no gap.
    """
    priced = panel.where(F.col("price").isNotNull()).select("commodity", "price_date").distinct()
    calendar = market_calendar(priced)
    last = calendar.agg(F.max("price_date").alias("last_date"), F.max("market_day").alias("last_day"))
    series = Window.partitionBy("commodity").orderBy("market_day")
    upcoming = F.lead(F.struct("market_day", "day_before")).over(series)
    # Both broadcasts are bounded by the calendar, not by the panel.
    return (priced.join(F.broadcast(calendar), "price_date")
                  .withColumn("_next", upcoming)
                  .join(F.broadcast(last))
                  .select("commodity", F.col("day_after").alias("gap_start"),
                          F.coalesce("_next.day_before", "last_date").alias("gap_end"),
                          (F.coalesce(F.col("_next.market_day") - 1, "last_day") - F.col("market_day"))
                          .cast("bigint").alias("missing_days"),
                          F.col("_next").isNull().alias("ongoing"))
                  .where("missing_days > 0"))
