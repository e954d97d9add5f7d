"""How low a commodity's mean price may fall in the coming month.

A month's move is measured in the commodity's own typical daily changes, which
makes calm and lively series comparable. What share of past moves went how far
down is then learned from all commodities together. Everything about a month
rests on earlier months alone, so past floors show how the method would have done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agriquote.functions.rounding import cents, mean_from_cents

# Moves are counted in tenths of a typical change, up to this many either way.
FARTHEST = 1_000


def monthly_moves(daily: DataFrame) -> DataFrame:
    """Per commodity and month: the days with a price before it (``n_before``), the last price and
    the typical change before it, its own mean price and ``move``.

    ``daily`` has one price per commodity and day. Each commodity also gets the month
    after the last one with any price, without a mean and move. ``move`` is null where
    the earlier prices never changed or ended in zero.
    """
    last_day = daily.agg(F.max("price_date")).scalar()
    coming = daily.select("commodity").distinct().select(
        "commodity", F.add_months(F.trunc(last_day, "month"), 1).alias("price_date"), F.lit(None).cast("decimal(10,2)").alias("price"))
    price, previous = F.col("price").cast("double"), F.col("_previous").cast("double")
    # A frame that ends with the month before is evaluated once a month, not once a day.
    before = Window.partitionBy("commodity").orderBy("_number").rangeBetween(Window.unboundedPreceding, -1)
    days = (daily.select("commodity", "price_date", "price").union(coming)
                 .withColumn("_previous", F.lag("price").over(Window.partitionBy("commodity").orderBy("price_date")))
                 .withColumn("_change", F.when(previous != 0, F.abs(price / previous - 1)))
                 .withColumn("_number", F.year("price_date") * 12 + F.month("price_date"))
                 .withColumn("n_before", F.count("price").over(before))
                 .withColumn("_last", F.max(F.struct("price_date", "price")).over(before))
                 .withColumn("typical_change", F.percentile("_change", 0.5).over(before))
                 .withColumn("_mean_change", F.avg("_change").over(before)))
    months = days.groupBy("commodity", F.trunc("price_date", "month").alias("month")).agg(
        F.max("n_before").alias("n_before"), F.max("_last")["price"].alias("last_price"),
        F.max("typical_change").alias("typical_change"), F.max("_mean_change").alias("_mean_change"),
        F.sum(cents(F.col("price"))).alias("_sum"), F.count("price").alias("_n"))
    # Prices that stand still on most days have a typical change of zero.
    unit = F.abs(F.col("last_price").cast("double")) * F.coalesce(F.nullif("typical_change", F.lit(0.0)), "_mean_change", F.lit(0.0))
    actual = F.when(F.col("_n") > 0, mean_from_cents(F.col("_sum"), F.col("_n")))
    return (months.withColumn("unit", unit).withColumn("actual_price", actual)
                  .withColumn("move", F.try_divide(F.col("actual_price") - F.col("last_price").cast("double"), F.col("unit")))
                  .drop("_mean_change", "_sum", "_n"))


def monthly_price_floor(daily: DataFrame, share: float = 0.1, least_days: int = 250, learn_days: int = 20) -> DataFrame:
    """The price that a month's mean falls below in ``share`` of all cases, for past months and the coming one.

    Covers months with at least ``least_days`` daily prices before them; months with
    ``learn_days`` already count as experience. Without any experience, or for prices
    that never changed, the floor is the last price. Needs one price per commodity
    and day (commodity, price_date, price); no rows give no rows.
    """
    # Read twice below, and far smaller than the prices.
    months = monthly_moves(daily).where(F.col("n_before") >= min(learn_days, least_days)).checkpoint()
    step = F.greatest(F.least(F.round(F.col("move") * 10), F.lit(float(FARTHEST))), F.lit(float(-FARTHEST)))
    counts = months.groupBy("month", F.when(F.col("move").isNotNull(), step).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    # One task suffices: a month has at most 2 * FARTHEST + 2 rows, however many commodities there are.
    earlier = Window.orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(Window.unboundedPreceding, -1)
    learned = (counts.select("month", (F.percentile("step", share, F.col("n")).over(earlier) / 10).alias("fall"))
                     .groupBy("month").agg(F.max("fall").alias("fall")))
    floor = F.col("last_price").cast("double") + F.coalesce("fall", F.lit(0.0)) * F.col("unit")
    return (months.where(F.col("n_before") >= least_days).join(F.broadcast(learned), "month")
                  .select("commodity", "month", "last_price", "typical_change", floor.alias("floor_price"), "actual_price")
                  .withColumn("breached", F.col("actual_price") < F.col("floor_price")))
