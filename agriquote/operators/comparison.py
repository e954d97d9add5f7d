"""Comparing prices between sources, feeds and markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agriquote.functions.joins import broadcast_if, row_bound
from agriquote.functions.partitions import in_even_parts
from agriquote.functions.rounding import half_even
from agriquote.operators.cleaning import LANDING_ORDER, incomplete
from agriquote.operators.hedging import daily_prices
from agriquote.operators.warehouse import fact_number
from agriquote.schemas import DEFAULT_REGION

# The two spellings under which the quote feed names itself.
FEED_SPELLINGS = ("quote-feed / exa", "Quote Feed / EXA")


def vendor_reconciliation(bars: DataFrame, catalogue: DataFrame, facts: DataFrame, commodity_dim: DataFrame,
                          region_dim: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Stored prices against the vendor's bars, per commodity and day.

    The vendor's price comes from the bar with the smallest ticker, then the
    latest fetch, then the smallest close, rounded as a loaded quote is. The
    stored price is that of the smallest ``price_id`` in ``region``. Bars of
    unknown tickers and bars or facts without a price don't count. Days outside
    a commodity's first and last bar are left out.

    Both sides meet in one aggregate that works as a full outer join: repeated
    bars and facts collapse before the shuffle, and no key is expanded.
    """
    names = catalogue.select("ticker", "commodity")
    offers = (bars.where(F.abs("close") < float("inf"))
                  .join(broadcast_if(names, row_bound(names)), "ticker")
                  .select("commodity", F.col("bar_date").alias("price_date"),
                          F.struct("ticker", (-F.unix_date("fetched_on")).alias("age"), "close").alias("bar")))
    here = region_dim.where(F.col("region") == region).select("region_id")
    ids = commodity_dim.select("commodity_id", "commodity")
    stored = (facts.where(F.col("price").isNotNull())
                   .join(broadcast_if(here, row_bound(here)), "region_id", "left_semi")
                   .join(broadcast_if(ids, row_bound(ids)), "commodity_id")
                   .select("commodity", "price_date", F.struct("price_id", "price").alias("fact")))
    both = (offers.unionByName(stored, allowMissingColumns=True).groupBy("commodity", "price_date")
                  .agg(F.min("bar").alias("bar"), F.min("fact")["price"].alias("stored_price")))
    # One row per calendar day of a commodity from here on.
    series = Window.partitionBy("commodity")
    bar_day = F.when(F.col("bar").isNotNull(), F.col("price_date"))
    vendor, kept = F.col("vendor_price"), F.col("stored_price")
    return (both.withColumn("_first", F.min(bar_day).over(series)).withColumn("_last", F.max(bar_day).over(series))
                .where(F.col("price_date").between(F.col("_first"), F.col("_last")))
                .withColumn("vendor_price", fact_number(half_even(F.col("bar.close"), 4), 4, 10))
                .select("commodity", "price_date", "vendor_price", "stored_price",
                        (kept - vendor).alias("difference"),
                        F.when(kept.isNull(), "vendor_only").when(vendor.isNull(), "stored_only")
                         .when(kept == vendor, "equal").otherwise("different").alias("status")))


def regional_basis(facts: DataFrame, commodity_dim: DataFrame, region_dim: DataFrame,
                   region: str = DEFAULT_REGION) -> DataFrame:
    """Monthly distance of each market's prices from those of the futures market ``region``.

    Only days with both prices count. ``avg_basis`` is the mean difference,
    ``basis_pct`` its share of the futures prices (null where these sum to 0).
    Each day's futures price reaches the other markets through a window over that
    day's markets, at most one row per region, so facts are not joined to
    themselves.
    """
    names = commodity_dim.select("commodity_id", "commodity")
    markets = region_dim.select("region_id", "region")
    daily = (daily_prices(facts, ("commodity_id", "region_id"))
             .join(broadcast_if(markets, row_bound(markets)), "region_id")
             .join(broadcast_if(names, row_bound(names)), "commodity_id"))
    at_home = F.col("region") == region
    same_day = Window.partitionBy("commodity_id", "price_date")
    paired = (daily.withColumn("futures", F.max(F.when(at_home, F.col("price"))).over(same_day))
                   .where(~at_home & F.col("futures").isNotNull()))
    basis, futures = F.sum(F.col("price") - F.col("futures")), F.sum("futures")
    return (paired.groupBy("commodity_id", "commodity", "region_id", "region",
                           F.trunc("price_date", "month").alias("month"))
                  .agg(F.count(F.lit(1)).alias("days"),
                       F.round(basis / F.count(F.lit(1)), 2).cast("decimal(12,2)").alias("avg_basis"),
                       F.try_divide(basis.cast("double") * 100, futures.cast("double")).alias("basis_pct")))


def source_disagreement(parsed: DataFrame, feeds: tuple[str, str] = FEED_SPELLINGS) -> DataFrame:
    """Commodity-days that both feeds report, but not with the same set of prices.

    ``parsed`` holds parsed raw lines before deduplication. ``a_price`` and
    ``b_price`` are each feed's first price in landing order; ``a_only`` and
    ``b_only`` count the prices that only one feed has. ``same_ticker`` tells
    whether the feeds also differ within one ticker (a missing one counts as a
    ticker). Repeated lines change nothing: they collapse into one row per
    ticker and price before anything is compared.
    """
    day = ["commodity", "price_date"]
    line = F.struct(*LANDING_ORDER)
    # Incomplete lines are left out inside the aggregate: a filter would parse every value a second time.
    first = {side: F.min(F.when((F.col("source") == feed) & ~incomplete(parsed), line)).alias(side)
             for side, feed in zip("ab", feeds)}
    lines = parsed.where(F.col("source").isin(*feeds)).select(*day, "ticker", "price", "source", *LANDING_ORDER)
    prices = (in_even_parts(lines, *day)
                    .groupBy(*day, "ticker", "price").agg(*first.values())
                    .where(F.col("a").isNotNull() | F.col("b").isNotNull())
                    # All windows below refine the day, so one shuffle serves them.
                    .repartition(*day))
    a, b = F.col("a").isNotNull(), F.col("b").isNotNull()
    by_price, by_ticker = Window.partitionBy(*day, "price"), Window.partitionBy(*day, "ticker")
    marked = (prices.withColumn("_a_has", F.bool_or(a).over(by_price)).withColumn("_b_has", F.bool_or(b).over(by_price))
                    .withColumn("_apart", F.bool_or(a).over(by_ticker) & F.bool_or(b).over(by_ticker)
                                & F.bool_or(a != b).over(by_ticker)))

    def only(one: str, other: str) -> F.Column:
        return F.count_distinct(F.when(F.col(one) & ~F.col(other), F.col("price")))

    return (marked.groupBy(*day)
                  .agg(F.min(F.when(a, F.struct("a", "price")))["price"].alias("a_price"),
                       F.min(F.when(b, F.struct("b", "price")))["price"].alias("b_price"),
                       only("_a_has", "_b_has").alias("a_only"), only("_b_has", "_a_has").alias("b_only"),
                       F.bool_or("_apart").alias("same_ticker"))
                  .where("a_price is not null and b_price is not null and a_only + b_only > 0"))
