"""The history of each quote as its snapshots reported it.

A quote is a (commodity, ticker, price date). Snapshots repeat it day after day,
mostly unchanged; the history keeps a row only where its price changed, with the
collection days between which that price was the known one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agriquote.functions.text import parse_iso_date
from agriquote.operators.cleaning import LANDING_ORDER, dedup_keep_first, incomplete

QUOTE = ["commodity", "ticker", "price_date"]


def collected_prices(parsed: DataFrame) -> DataFrame:
    """The price of each quote on each collection day that has it.

    ``parsed`` holds parsed raw lines before any are dropped, ``collected_on``
    still as text. Of several lines of one day the first in landing order
    counts. A missing ticker is a value of its own.
    """
    lines = parsed.select(*QUOTE, parse_iso_date("collected_on").alias("collected_on"), *LANDING_ORDER, "price")
    usable = ~incomplete(lines) & F.col("collected_on").isNotNull()
    return dedup_keep_first(lines, (*QUOTE, "collected_on"), keep=usable).select(*QUOTE, "collected_on", "price")


def price_versions(prices: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Versions of each quote: price, ``valid_from`` and ``valid_to`` (null for the latest).

    A version starts on the first collection day of a quote and on each day
    whose price differs from the one before, so a return to an older price is a
    new version. Days without the quote change nothing.

    With ``history``, the versions found so far, ``prices`` holds only what was
    collected since: closed versions stay as they are, and open ones take part
    as the price known before. Prices that the history already covers add
    nothing. Snapshots older than the history's last one need a full rebuild.
    """
    seen = prices.select(*QUOTE, "collected_on", "price", F.lit(None).cast("int").alias("_earlier"))
    if history is not None:
        latest = history.where("valid_to is null")
        seen = seen.unionByName(latest.select(
            *QUOTE, F.col("valid_from").alias("collected_on"), "price", (F.col("version") - 1).alias("_earlier")))
    # One row per collection day of a quote, so the calendar bounds each window.
    quote = Window.partitionBy(*QUOTE)
    in_order = quote.orderBy("collected_on", F.col("_earlier").isNull())
    before = F.lag("price").over(in_order)
    versions = (seen.withColumn("_changed", before.isNull() | (F.col("price") != before))
                    .withColumn("_earlier", F.coalesce(F.max("_earlier").over(quote), F.lit(0)))
                    .where("_changed")
                    .select(*QUOTE, (F.row_number().over(quote.orderBy("collected_on")) + F.col("_earlier")).alias("version"),
                            "price", F.col("collected_on").alias("valid_from"),
                            F.lead("collected_on").over(quote.orderBy("collected_on")).alias("valid_to")))
    return versions if history is None else history.where("valid_to is not null").unionByName(versions)


def prices_known_on(history: DataFrame, day: str | dt.date) -> DataFrame:
    """The version of each quote that was valid on a collection day."""
    day = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))
