"""Three-sigma and interquartile outlier reports.

Per-commodity statistics are aggregated (combined map-side) and joined
back. When the caller proves the number of groups small (for the panel, by
the commodity dimension's size) the statistics are broadcast, so the panel
itself is never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agriquote.functions.joins import broadcast_if, row_bound
from agriquote.functions.rounding import cents, half_even, half_up_decimal
from agriquote.schemas import DEFAULT_REGION

NO_BOUND = 1 << 62


def _exact_mean(price: Column) -> Column:
    return F.try_divide(F.sum(price), F.count(price))


def group_stats(panel: DataFrame, group: str = "commodity") -> DataFrame:
    """Exact mean (decimal), sample deviation and count of non-null prices."""
    return panel.groupBy(group).agg(
        _exact_mean(F.col("price")).alias("_mean_exact"),
        F.stddev_samp(F.col("price").cast("double")).alias("sd_price"),
        F.count("price").alias("_n"),
        F.sum(cents(F.col("price"))).alias("_sum_cents"))


def attach_group_stats(panel: DataFrame, groups_bound: int = NO_BOUND) -> DataFrame:
    """Each row with its commodity's mean and sample deviation of price."""
    stats = group_stats(panel).select(
        "commodity",
        F.try_divide(F.col("_sum_cents").cast("double"), F.col("_n") * F.lit(100.0)).alias("mean_price"),
        "sd_price")
    return (panel.join(broadcast_if(stats, groups_bound), "commodity", "left")
                 .select("price_id", "commodity", "price_date", "price", "mean_price", "sd_price"))


def _anomaly_type(price: Column, k: float) -> Column:
    """What makes a price an anomaly, by the mean ``m`` and deviation ``s`` of its row; else null."""
    m, spread = F.col("m").cast("double"), F.lit(k) * F.col("s")
    return (F.when(price < 0, "negative_price")
             .when(price.cast("double") > m + spread, "above_limit")
             .when(price.cast("double") < m - spread, "below_limit"))


def _anomalous_facts(facts: DataFrame, commodity_dim: DataFrame, k: float, groups_bound: int) -> DataFrame:
    """The anomalous facts with their commodity, its ``m`` and ``s``, and ``anomaly_type``."""
    dim = commodity_dim.select("commodity_id", "commodity")
    known = facts.join(broadcast_if(dim, groups_bound), "commodity_id", "inner")
    stats = (known.groupBy("commodity_id")
                  .agg(_exact_mean(F.col("price")).alias("m"),
                       F.stddev_samp(F.col("price").cast("double")).alias("s")))
    return (known.join(broadcast_if(stats, groups_bound), "commodity_id", "inner")
                 .withColumn("anomaly_type", _anomaly_type(F.col("price"), k))
                 .where(F.col("anomaly_type").isNotNull()))


def anomaly_report(facts: DataFrame, commodity_dim: DataFrame, k: float = 3.0,
                   groups_bound: int = NO_BOUND) -> DataFrame:
    """Stored facts that are negative or beyond k sample deviations of their
    commodity's all-history mean, labelled by kind.

    Statistics pool every region and count repeated keys. Comparisons use
    unrounded limits; the reported mean and limits are rounded half away
    from zero. Negatives take precedence and appear even without limits.
    """
    m, spread = F.col("m").cast("double"), F.lit(k) * F.col("s")
    return (_anomalous_facts(facts, commodity_dim, k, groups_bound)
                 .select("price_id", "commodity", "price_date", "price",
                         half_up_decimal(F.col("m"), 2, 12).alias("mean_price"),
                         half_up_decimal(m + spread, 2, 12).alias("upper_limit"),
                         half_up_decimal(m - spread, 2, 12).alias("lower_limit"),
                         "anomaly_type")
                 .orderBy("commodity", "price_date", "price_id"))


def recheck_anomalies(facts: DataFrame, commodity_dim: DataFrame, region_dim: DataFrame, parsed: DataFrame,
                      region: str = DEFAULT_REGION, k: float = 3.0, groups_bound: int = NO_BOUND) -> DataFrame:
    """Every anomaly of :func:`anomaly_report` held against all quotes landed for its day.

    ``parsed`` holds parsed raw lines before deduplication; they tell about facts of
    ``region`` only. ``landed_price`` is their median, the lower one of two. A fact
    is confirmed if that price is the same kind of anomaly, refuted if not, and then
    corrected to it, and unverified without such quotes. Lines delivered twice count
    once.
    """
    home = region_dim.where(F.col("region") == region).select("region_id", F.lit(True).alias("_home"))
    day = ["commodity", "price_date"]
    odd = _anomalous_facts(facts, commodity_dim, k, groups_bound).join(broadcast_if(home, row_bound(home)), "region_id", "left")
    landed = (parsed.select(*day, "price", "file_path", "line_no").join(odd.select(*day).distinct(), day, "left_semi")
                    .where(F.col("price").isNotNull()).dropDuplicates(["file_path", "line_no"])
                    .groupBy(*day).agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("_landed")))
    found, refuted = F.col("landed_price"), F.col("verdict") == "refuted"
    return (odd.join(landed, day, "left")
               .withColumn("landed_price", F.when(F.col("_home"), F.round(F.col("_landed").cast("decimal(38,4)"), 2).cast("decimal(10,2)")))
               .withColumn("verdict", F.when(found.isNull(), "unverified")
                           .when(_anomaly_type(found, k).eqNullSafe(F.col("anomaly_type")), "confirmed").otherwise("refuted"))
               .select("price_id", *day, "price", "anomaly_type", "landed_price", "verdict",
                       F.when(refuted, found).otherwise(F.col("price")).alias("corrected_price")))


def selection_anomalies(selection: DataFrame, k: float = 3.0,
                        groups_bound: int = NO_BOUND) -> DataFrame:
    """Rows beyond k deviations of the selection's own commodity mean.

    No negative rule, so a one-price commodity never appears; the mean and
    limits are rounded half to even; newest first.
    """
    stats = group_stats(selection).select(
        "commodity",
        F.col("_mean_exact").alias("exact"),
        F.col("_mean_exact").cast("double").alias("m"),
        F.col("sd_price").alias("s"))
    upper = F.col("m") + F.lit(k) * F.col("s")
    lower = F.col("m") - F.lit(k) * F.col("s")
    price = F.col("price").cast("double")
    return (selection.join(broadcast_if(stats, groups_bound), "commodity", "inner")
                     .where((price > upper) | (price < lower))
                     .select("price_id", "commodity", "price_date", "price",
                             F.bround("exact", 2).cast("double").alias("mean_price"),
                             half_even(upper, 2).alias("upper_limit"),
                             half_even(lower, 2).alias("lower_limit"))
                     .orderBy(F.col("price_date").desc(), "commodity", "price_id"))


def quartiles(panel: DataFrame, group: str = "commodity") -> DataFrame:
    """Exact, linearly interpolated quartiles per group, in cents.

    ``percentile`` over integer cents is exact: the interpolation weights
    are quarters, so every result is an exact multiple of 1/4 cent. Its
    state holds one counter per distinct price, not per row.
    """
    c = cents(F.col("price"))
    return (panel.where(F.col("price").isNotNull())
                 .groupBy(group)
                 .agg(F.percentile(c, [0.25, 0.5, 0.75]).alias("_q"),
                      F.min("price").alias("_min"), F.max("price").alias("_max"),
                      F.count(F.lit(1)).alias("_n"))
                 .select(group, F.col("_q")[0].alias("q1c"), F.col("_q")[1].alias("q2c"),
                         F.col("_q")[2].alias("q3c"), "_min", "_max", "_n"))


def with_fences(q: DataFrame, k: float = 1.5) -> DataFrame:
    iqr = F.col("q3c") - F.col("q1c")
    return (q.withColumn("lo_fence_c", F.col("q1c") - F.lit(k) * iqr)
             .withColumn("hi_fence_c", F.col("q3c") + F.lit(k) * iqr))


def _outside(lo: str = "lo_fence_c", hi: str = "hi_fence_c") -> Column:
    c = cents(F.col("price")).cast("double")
    return (c < F.col(lo)) | (c > F.col(hi))


def iqr_outliers(panel: DataFrame, k: float = 1.5, groups_bound: int = NO_BOUND) -> DataFrame:
    """Rows strictly outside ``[q1 - k*IQR, q3 + k*IQR]`` of their commodity."""
    fences = with_fences(quartiles(panel), k).select("commodity", "lo_fence_c", "hi_fence_c")
    return (panel.where(F.col("price").isNotNull())
                 .join(broadcast_if(fences, groups_bound), "commodity", "inner")
                 .where(_outside())
                 .select("price_id", "commodity", "price_date", "price"))


def outlier_counts(panel: DataFrame, k: float = 1.5, groups_bound: int = NO_BOUND) -> DataFrame:
    """Outliers per commodity, zeros included, plus a total row (null name)."""
    fences = with_fences(quartiles(panel), k).select("commodity", "lo_fence_c", "hi_fence_c")
    flagged = (panel.join(broadcast_if(fences, groups_bound), "commodity", "left")
                    .withColumn("_out", F.coalesce(_outside(), F.lit(False))))
    counts = flagged.groupBy("commodity").agg(F.count_if("_out").alias("outliers"))
    total = counts.agg(F.coalesce(F.sum("outliers"), F.lit(0)).alias("outliers"))
    return counts.unionByName(total.select(F.lit(None).cast("string").alias("commodity"), "outliers"))


def box_summary(panel: DataFrame, k: float = 1.5, groups_bound: int = NO_BOUND) -> DataFrame:
    """Quartiles, whiskers and the count of points beyond them per commodity.

    Whiskers are the most extreme prices inside the fences.
    """
    fences = with_fences(quartiles(panel), k)
    priced = panel.where(F.col("price").isNotNull())
    inside = ~_outside()
    per = (priced.join(broadcast_if(fences.select("commodity", "lo_fence_c", "hi_fence_c"),
                                    groups_bound), "commodity", "inner")
                 .groupBy("commodity")
                 .agg(F.min(F.when(inside, F.col("price"))).alias("lw"),
                      F.max(F.when(inside, F.col("price"))).alias("uw"),
                      F.count_if(~inside).alias("outliers")))
    return (fences.join(per, "commodity", "inner")
                  .select("commodity",
                          (F.col("q1c") / 100.0).alias("q1"),
                          (F.col("q2c") / 100.0).alias("median"),
                          (F.col("q3c") / 100.0).alias("q3"),
                          F.col("lw").cast("double").alias("lower_whisker"),
                          F.col("uw").cast("double").alias("upper_whisker"),
                          F.col("outliers").cast("bigint")))
