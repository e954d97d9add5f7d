"""Streaming three-sigma alerts against each commodity's statistics so far.

A quote raises an alert when at least two earlier quotes exist and it lies
strictly beyond mean +- k deviations of them; every new quote then joins
the statistics. Only the first quote of a commodity's day counts, so one
repeated by a later snapshot is not counted twice.

Each micro-batch reads the quotes stored for its own months, to tell which
days are new, and one row of totals per commodity from the batch before.
The statistics before each quote are those totals merged with a running
window over the batch, which holds at most one row per commodity and day.
All files of a batch carry its number, and a batch replayed after a failure
reads only what earlier batches wrote and replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriquote.streaming.ingest import store_quotes

ALERTS = ("commodity string, price_date date, price double, file_path string, line_no bigint, "
          "mean_before double, sd_before double, n_before bigint, batch bigint")
TOTALS = "commodity string, n bigint, mean double, m2 double, low double, high double"


def _merged(n: F.Column, mean: F.Column, m2: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """Count, mean and sum of squared deviations of the stored totals
    (``n0``, ``mean0``, ``m20``) and a further group of quotes together."""
    n0, n1 = F.coalesce("n0", F.lit(0)), F.coalesce(n, F.lit(0))
    mean0, mean1 = F.coalesce("mean0", mean), F.coalesce(mean, "mean0")
    both = n0 + n1
    gap = mean1 - mean0
    return (both, mean0 + F.try_divide(gap * n1, both),
            F.coalesce("m20", F.lit(0.0)) + F.coalesce(m2, F.lit(0.0)) + F.try_divide(gap * gap * n0 * n1, both))


def with_statistics_before(quotes: DataFrame, totals: DataFrame) -> DataFrame:
    """Each new quote with the count, mean and sample deviation of its
    commodity's quotes before it in landing order.

    The deviation of equal prices is exactly 0 and their mean is the price.
    """
    earlier = (Window.partitionBy("commodity").orderBy("file_path", "line_no", "price_date")
                     .rowsBetween(Window.unboundedPreceding, -1))
    known = totals.select("commodity", *[F.col(c).alias(f"{c}0") for c in ("n", "mean", "m2", "low", "high")])
    p = F.col("price")
    n, mean, m2 = _merged(F.col("n1"), F.col("mean1"), F.col("m21"))
    return (quotes.join(known, "commodity", "left")
                  .withColumn("n1", F.count(p).over(earlier)).withColumn("mean1", F.avg(p).over(earlier))
                  .withColumn("m21", F.var_pop(p).over(earlier) * F.col("n1"))
                  .withColumn("low", F.least("low0", F.min(p).over(earlier)))
                  .withColumn("high", F.greatest("high0", F.max(p).over(earlier)))
                  .withColumn("n_before", n)
                  .withColumn("mean_before", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(mean))
                  .withColumn("sd_before", F.when(F.col("n_before") >= 2, F.when(F.col("low") == F.col("high"), 0.0)
                                                  .otherwise(F.sqrt(m2 / (F.col("n_before") - 1))))))


def extend_totals(totals: DataFrame, quotes: DataFrame) -> DataFrame:
    """The totals per commodity after the new quotes joined them."""
    p = F.col("price")
    known = totals.select("commodity", *[F.col(c).alias(f"{c}0") for c in ("n", "mean", "m2", "low", "high")])
    added = quotes.groupBy("commodity").agg(
        F.count(p).alias("n1"), F.avg(p).alias("mean1"), (F.var_pop(p) * F.count(p)).alias("m21"),
        F.min(p).alias("low1"), F.max(p).alias("high1"))
    n, mean, m2 = _merged(F.col("n1"), F.col("mean1"), F.col("m21"))
    return known.join(added, "commodity", "full").select(
        "commodity", n.alias("n"), mean.alias("mean"), m2.alias("m2"),
        F.least("low0", "low1").alias("low"), F.greatest("high0", "high1").alias("high"))


def _write_alerts(spark: SparkSession, table: str, first: DataFrame, batch_id: int, k: float) -> None:
    fresh = first.where(F.col("since") == batch_id)
    totals = (spark.read.schema(TOTALS).parquet(f"{table}/totals/batch={batch_id - 1}") if batch_id
              else spark.createDataFrame([], TOTALS))
    band = F.lit(k) * F.col("sd_before")
    (with_statistics_before(fresh, totals)
     .where((F.col("price") > F.col("mean_before") + band) | (F.col("price") < F.col("mean_before") - band))
     .select("commodity", "price_date", "price", "file_path", "line_no", "mean_before", "sd_before", "n_before")
     .write.mode("overwrite").parquet(f"{table}/alerts/batch={batch_id}"))
    extend_totals(totals, fresh).write.mode("overwrite").parquet(f"{table}/totals/batch={batch_id}")


def alert_view(spark: SparkSession, table: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(f"{table}/alerts").drop("batch")


def start_alerts(stream: DataFrame, table: str, checkpoint: str, k: float = 3.0, available_now: bool = True):
    """Keep the alerts of a stream of raw lines (see
    :func:`agriquote.streaming.ingest.quote_stream`) in ``table``, with
    progress in ``checkpoint``; read them with :func:`alert_view`."""
    spark = stream.sparkSession
    writer = (stream.writeStream.foreachBatch(
        lambda df, bid: store_quotes(df, table, bid, lambda first: _write_alerts(spark, table, first, bid, k)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
