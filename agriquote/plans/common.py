"""Shared reading of the star tables for the jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriquote.functions.joins import row_bound
from agriquote.operators.panel import price_panel, select_panel
from agriquote.tables import read_table

# What the trailing-year reports take as "today" unless told otherwise.
AS_OF = "2024-11-29"


def panel_of(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The price panel of a warehouse folder and the dimension's row bound.

    The bound (rows of commodity_dim) caps the number of per-commodity
    groups any panel aggregate can have, which proves those aggregates
    small enough to broadcast.
    """
    facts = read_table(spark, root, "price_facts")
    dim = read_table(spark, root, "commodity_dim")
    bound = row_bound(dim)
    return price_panel(facts, dim, bound), bound


def selection_of(spark: SparkSession, root: str, commodities: Iterable[str] | DataFrame | None = None,
                 start: str | dt.date | None = None, end: str | dt.date | None = None) -> tuple[DataFrame, int]:
    """As ``panel_of``, for the chosen commodities and the days from ``start`` to
    ``end``, both included. What isn't given sets no limit."""
    panel, bound = panel_of(spark, root)
    if commodities is not None:
        panel = select_panel(panel, commodities)
    if start is not None:
        panel = panel.where(F.col("price_date") >= F.lit(start).cast("date"))
    if end is not None:
        panel = panel.where(F.col("price_date") <= F.lit(end).cast("date"))
    return panel, bound
