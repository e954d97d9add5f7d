"""Sizing the work of one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_even_parts(rows: DataFrame, *by: str) -> DataFrame:
    """The same rows in partitions of about the size that the session advises.

    Landed lines compress so well that one file split can hold ten million,
    too many to sort in one task. Rows equal in ``by`` come together, unless
    they are too many for one partition.
    """
    return rows.hint("rebalance", *[F.col(c) for c in by])


def in_even_parts_to_group(rows: DataFrame, *by: str) -> DataFrame:
    """As :func:`in_even_parts`, for rows that are grouped by ``by`` next.

    Grouping right after a shuffle by the same columns needs each partition whole,
    however large it is. Dealt by a hash of its own, large partitions are split: each
    part is grouped first, and only what is left of it is shuffled to finish the groups.
    """
    return in_even_parts(rows.withColumn("_dealt", F.xxhash64(*by)), "_dealt").drop("_dealt")
