"""Positions of rows in a per-group order without a one-task window.

A plain ``row_number().over(Window.partitionBy(group))`` sorts each group in
one task, so a series holding a third of all rows stalls the job. Here the
position is built from counts instead:

1. count rows per (group, day) - a partial/final aggregate;
2. a running sum of those counts per group - a window over one row per
   day, so its size is bounded by the calendar, not by the data;
3. number rows within each (group, day) by the tie-breaker.

The result is the exact 1-based position ``_pos`` and the group size
``_size``. Callers add a coarse bucket of the tie-breaker (such as a range
of ids) as the last ordering key, so even a single (series, day) holding a
large share of the rows is numbered by many tasks.
"""


from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKET_ROWS = 1 << 16


def id_bucket(col: str) -> F.Column:
    """A range bucket of a numeric id that preserves the id order."""
    return F.floor(F.col(col) / F.lit(ID_BUCKET_ROWS))


def positions(df: DataFrame, group: list[str], order: list[str],
              tiebreak: list[str], with_size: bool = False) -> DataFrame:
    """Add ``_pos``: 1-based position of each row within ``group`` when
    ordered by ``order`` then ``tiebreak``; with ``with_size`` also ``_size``,
    the number of rows of its group.

    ``order`` holds coarse keys with few distinct values per group (a day,
    then perhaps a name); the running counts are taken level by level, each
    window partitioned by the keys before it, so no window holds more rows
    than there are distinct values of one key under one parent.
    """
    keys = group + order
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts
    parts = []
    for j in range(len(order)):
        level_keys = group + order[:j + 1]
        parent = group + order[:j]
        w = (Window.partitionBy(*parent) if parent else Window.partitionBy()).orderBy(order[j])
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        if j == len(order) - 1:
            offsets = offsets.withColumn(f"_b{j}", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        else:
            level = (counts.groupBy(*level_keys).agg(F.sum("_n").alias("_m"))
                           .select(*level_keys, F.coalesce(F.sum("_m").over(before), F.lit(0)).alias(f"_b{j}")))
            offsets = offsets.join(level, level_keys, "inner")
        parts.append(F.col(f"_b{j}"))
    select = [*keys, sum(parts[1:], parts[0]).alias("_before")]
    if with_size:
        size_w = Window.partitionBy(*group) if group else Window.partitionBy()
        select.append(F.sum("_n").over(size_w).alias("_size"))
    offsets = offsets.select(*select)
    within = Window.partitionBy(*keys).orderBy(*tiebreak)
    return (_join_null_safe(df, offsets, keys)
              .withColumn("_pos", F.col("_before") + F.row_number().over(within))
              .drop("_before"))


def _join_null_safe(df: DataFrame, offsets: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null, keeping df's columns."""
    renamed = offsets.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                             *[c for c in offsets.columns if c not in keys])
    cond = [df[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
    return df.join(renamed, cond, "inner").drop(*[f"_k_{k}" for k in keys])


def ranked(df: DataFrame, order: list[str | Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, which must
    tell all rows apart.

    Rows are range-partitioned by the order and numbered inside their
    partition, above the rows of all partitions before it. The partition of
    each row is fixed by a checkpoint, so that counts and numbers agree.
    """
    placed = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row per partition from here to the join.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
                     .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("_part").orderBy(*order)
    return (placed.join(F.broadcast(offsets), "_part")
                  .withColumn(name, F.col("_before") + F.row_number().over(within))
                  .select(*df.columns, name))
