"""Distribution summaries of price per commodity.

Prices are handled as exact integer cents where results must be exact:
quartiles interpolate between cents with quarter weights, bin edges and
bin placement are integer arithmetic, and means are sum/count divisions
rounded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agriquote.functions.joins import broadcast_if
from agriquote.functions.rounding import cents, half_even, mean_from_cents
from agriquote.operators.outliers import NO_BOUND, _outside, quartiles, with_fences


def describe_prices(panel: DataFrame) -> DataFrame:
    """Mean, median, sample deviation, extremes and quartiles per commodity,
    each rounded half to even at 2 decimals; one aggregate, no join."""
    c = cents(F.col("price"))
    q = F.percentile(c, [0.25, 0.5, 0.75])
    return (panel.groupBy("commodity")
                 .agg(F.bround(F.try_divide(F.sum("price"), F.count("price")), 2)
                       .cast("double").alias("mean"),
                      q.alias("_q"),
                      half_even(F.stddev_samp(F.col("price").cast("double")), 2).alias("stddev"),
                      F.min("price").cast("double").alias("min"),
                      F.max("price").cast("double").alias("max"))
                 .select("commodity", "mean",
                         (F.rint(F.col("_q")[1]) / 100.0).alias("median"),
                         "stddev", "min", "max",
                         (F.rint(F.col("_q")[0]) / 100.0).alias("q1"),
                         (F.rint(F.col("_q")[2]) / 100.0).alias("q3")))


def describe_with_outliers(panel: DataFrame, k: float = 1.5,
                           groups_bound: int = NO_BOUND) -> DataFrame:
    """The exploratory report: :func:`describe_prices` plus IQR outlier counts."""
    fences = with_fences(quartiles(panel), k).select("commodity", "lo_fence_c", "hi_fence_c")
    counts = (panel.where(F.col("price").isNotNull())
                   .join(broadcast_if(fences, groups_bound), "commodity", "inner")
                   .groupBy("commodity").agg(F.count_if(_outside()).alias("outliers")))
    return (describe_prices(panel).join(counts, "commodity", "left")
            .select("commodity", "mean", "median", "stddev", "min", "max", "q1", "q3",
                    F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers")))


def price_histogram(panel: DataFrame, bins: int = 30, groups_bound: int = NO_BOUND) -> DataFrame:
    """Equal-width bins over each commodity's own range, empty bins included.

    Bins are closed on the left and the last also holds the maximum. A
    constant series is widened by 0.5 each way. A price's bin is
    ``(cents - lo) * bins div (hi - lo)``, exact integer arithmetic.
    """
    c = cents(F.col("price"))
    priced = panel.where(F.col("price").isNotNull())
    stats = (priced.groupBy("commodity")
                   .agg(F.min(c).alias("lo"), F.max(c).alias("hi"),
                        F.count(F.lit(1)).alias("n"), F.sum(c).alias("s"))
                   .withColumn("_flat", F.col("lo") == F.col("hi"))
                   .withColumn("lo", F.when(F.col("_flat"), F.col("lo") - 50).otherwise(F.col("lo")))
                   .withColumn("hi", F.when(F.col("_flat"), F.col("hi") + 50).otherwise(F.col("hi"))))
    placed = (priced.join(broadcast_if(stats.select("commodity", "lo", "hi"), groups_bound),
                          "commodity", "inner")
                    .withColumn("_c", c)
                    .selectExpr("commodity",
                                f"cast(least((_c - lo) * {bins} div (hi - lo), {bins - 1}) as int) as bin"))
    counts = placed.groupBy("commodity", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("commodity", "lo", "hi", "n", "s",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    span = F.col("hi") - F.col("lo")

    def edge(b):
        return (F.col("lo") * bins + b * span).cast("double") / F.lit(bins * 100.0)

    return (grid.join(counts, ["commodity", "bin"], "left")
                .select("commodity", F.col("bin").cast("int").alias("bin"),
                        edge(F.col("bin")).alias("bin_start"),
                        edge(F.col("bin") + 1).alias("bin_end"),
                        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                        mean_from_cents(F.col("s"), F.col("n")).alias("mean_price")))


def minmax_normalize(panel: DataFrame, groups_bound: int = NO_BOUND) -> DataFrame:
    """Each price rescaled to 0-100 over its commodity's own range.

    Null for a null price or a constant series; computed as one division of
    exact cents, so values stay inside [0, 100].
    """
    c = cents(F.col("price"))
    rng = panel.groupBy("commodity").agg(F.min(c).alias("lo"), F.max(c).alias("hi"))
    return (panel.join(broadcast_if(rng, groups_bound), "commodity", "left")
                 .select("price_id", "commodity", "price_date",
                         F.when(F.col("hi") > F.col("lo"),
                                (c - F.col("lo")).cast("double") * 100.0
                                / (F.col("hi") - F.col("lo")).cast("double")).alias("normalized")))


def approx_describe_prices(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count, mean and extremes with approximate quartiles.

    ``percentile_approx`` keeps a bounded sketch per group instead of every
    distinct price; its rank error is at most n / accuracy.
    """
    p = F.col("price").cast("double")
    return (panel.where(F.col("price").isNotNull())
                 .groupBy("commodity")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum(cents(F.col("price"))).alias("_s"),
                      F.min("price").alias("min"), F.max("price").alias("max"),
                      F.percentile_approx(p, [0.25, 0.5, 0.75], accuracy).alias("_q"))
                 .select("commodity", "n", mean_from_cents(F.col("_s"), F.col("n")).alias("mean"),
                         "min", "max", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3")))


def approx_active_series(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of commodities quoted per month (HyperLogLog++)."""
    return (panel.where(F.col("price").isNotNull())
                 .groupBy(F.trunc("price_date", "month").alias("month"))
                 .agg(F.approx_count_distinct("commodity", rsd).alias("active")))


def _squared_share(apart: F.Column, weight: F.Column) -> F.Column:
    """``apart * apart / weight`` as a struct that sorts exactly as the fraction does.

    Written out by long division, as the square has no room in a decimal: whole
    part (in two pieces) and two steps of 18 decimal places. Two such fractions
    that differ do so within these places, up to six billion prices in a series.
    """
    exact, step, digits = "decimal(38,0)", F.lit(10 ** 12), F.lit(10 ** 18)

    def over(a: F.Column, b: F.Column) -> F.Column:
        return F.call_function("div", a, b).cast(exact)

    whole, rest = over(apart, weight), (apart % weight).cast(exact)
    square = (rest * rest).cast(exact)
    # apart^2 / weight = whole * (whole * weight + 2 * rest) + rest^2 / weight
    factor = (whole * weight + rest * 2).cast(exact)
    low = (whole * (factor % step) + over(square, weight)).cast(exact)
    left = (square % weight).cast(exact)
    shifted = (left * digits).cast(exact)
    again = ((shifted % weight).cast(exact) * digits).cast(exact)
    return F.struct((whole * over(factor, step) + over(low, step)).cast(exact), (low % step).cast(exact),
                    over(shifted, weight), over(again, weight))


def price_regimes(panel: DataFrame) -> DataFrame:
    """Best split of each commodity's prices into a low and a high regime.

    For every candidate threshold t (a distinct price), low = prices <= t and
    high = the rest; minimising the summed squared deviations is the same as
    maximising the squared distance of the two means, weighted by
    ``n_low * n_high``. Thresholds within a billionth of the best are compared
    exactly, so only true ties go to the smallest t, at any price level. Running
    sums run over distinct prices (a window bounded by the number of distinct
    prices, as an exact quantile is).
    """
    exact = "decimal(38,0)"
    whole = Window.partitionBy("commodity")
    run = whole.orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    # Sums of differences to the lowest price, which stay small.
    above_base = (cents(F.col("price")) - F.col("base")).cast(exact) * F.col("cnt")
    cand = (panel.where(F.col("price").isNotNull())
                 .groupBy("commodity", "price").agg(F.count(F.lit(1)).cast(exact).alias("cnt"))
                 .withColumn("base", F.min(cents(F.col("price"))).over(whole))
                 .withColumn("sc", above_base.cast(exact))
                 .withColumn("n_low", F.sum("cnt").over(run).cast(exact))
                 .withColumn("s_low", F.sum("sc").over(run).cast(exact))
                 .withColumn("n_high", (F.sum("cnt").over(whole) - F.col("n_low")).cast(exact))
                 .withColumn("s_high", (F.sum("sc").over(whole) - F.col("s_low")).cast(exact))
                 .withColumn("only", F.min("price").over(whole) == F.max("price").over(whole))
                 .where((F.col("n_high") > 0) | F.col("only")))
    apart = (F.col("s_high") * F.col("n_low") - F.col("s_low") * F.col("n_high")).cast(exact)
    weight = F.greatest(F.col("n_low") * F.col("n_high"), F.lit(1)).cast(exact)
    rough = F.pow(F.col("apart").cast("double"), 2.0) / F.col("weight").cast("double")
    close = (cand.withColumn("apart", apart).withColumn("weight", weight).withColumn("rough", rough)
                 .withColumn("top", F.max("rough").over(whole)).where(F.col("rough") >= F.col("top") * (1 - 1e-9)))
    best = F.max_by(F.struct("price", "n_low", "s_low", "n_high", "s_high", "base"),
                    F.struct(_squared_share(F.col("apart"), F.col("weight")), -F.col("price")))
    pick = close.groupBy("commodity").agg(best.alias("b"))

    def mean(s: str, n: str) -> F.Column:
        return mean_from_cents(F.col(s) + F.col("b.base") * F.col(n), F.col(n))

    return pick.select(
        "commodity",
        F.col("b.price").alias("threshold"),
        mean("b.s_low", "b.n_low").alias("low_mean"),
        F.when(F.col("b.n_high") > 0, mean("b.s_high", "b.n_high")).alias("high_mean"),
        F.col("b.n_low").cast("bigint").alias("low_count"),
        F.col("b.n_high").cast("bigint").alias("high_count"))
