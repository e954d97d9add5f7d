"""Reading the stored tables of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAR_TABLES = ("commodity_dim", "region_dim", "price_facts")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))
