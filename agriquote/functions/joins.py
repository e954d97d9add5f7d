"""Join helpers with a proven size bound for broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped whole to every task. Beyond it the
# join falls back to a shuffle join planned by Spark.
BROADCAST_MAX_ROWS = 2_000_000


def row_bound(df: DataFrame, limit: int = BROADCAST_MAX_ROWS) -> int:
    """Number of rows of ``df`` when at most ``limit``, else ``limit + 1``.

    Meant for stored dimension tables, where the count is a cheap metadata
    scan.
    """
    return df.limit(limit + 1).count()


def broadcast_if(df: DataFrame, bound_rows: int,
                 limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when ``bound_rows`` proves ``df`` small."""
    return F.broadcast(df) if bound_rows <= limit else df
