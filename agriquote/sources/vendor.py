"""Vendor daily bars reshaped into raw quote rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriquote.functions.joins import broadcast_if, row_bound
from agriquote.schemas import DEFAULT_BAR_SOURCE


def bars_to_quotes(bars: DataFrame, catalogue: DataFrame,
                   source: str = DEFAULT_BAR_SOURCE,
                   collected_on: str | dt.date | None = None) -> DataFrame:
    """The seven raw quote columns from fetched bars.

    The close is the quote price; volume is null when the vendor gives none
    (or has no volume column); bars of tickers missing from the catalogue
    drop; repeated bars stay. ``collected_on`` defaults to each bar's fetch
    day.
    """
    cat = catalogue.select("ticker", "commodity")
    volume = F.col("volume").cast("bigint") if "volume" in bars.columns else F.lit(None).cast("bigint")
    day = F.col("fetched_on") if collected_on is None else F.lit(collected_on).cast("date")
    return (bars.join(broadcast_if(cat, row_bound(cat)), "ticker", "inner")
                .select(F.col("bar_date").alias("price_date"), "commodity", "ticker",
                        F.col("close").cast("double").alias("raw_price"), volume.alias("volume"),
                        F.lit(source).alias("source"), day.alias("collected_on")))


def bars_as_batch(bars: DataFrame) -> DataFrame:
    """Bars as a text quote batch of their own layout (ticker and days)."""
    return bars.select("ticker", F.date_format("bar_date", "yyyy-MM-dd").alias("price_date"),
                       F.date_format("fetched_on", "yyyy-MM-dd").alias("collected_on"))


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; a column a batch lacks is null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
