"""The daily price panel and the ways the dashboard narrows it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agriquote.functions.joins import broadcast_if, row_bound

PANEL_COLUMNS = ["price_id", "commodity", "ticker", "price_date", "price", "volume"]


def price_panel(facts: DataFrame, commodity_dim: DataFrame,
                dim_rows: int | None = None) -> DataFrame:
    """Facts inner-joined to commodity names; every analysis reads this.

    Facts with a null or unknown commodity id drop; regions are pooled and
    repeated fact keys stay separate rows. The dimension is broadcast when
    its checked row count allows, otherwise Spark plans a shuffle join.
    """
    dim = commodity_dim.select("commodity_id", "commodity", "ticker")
    bound = row_bound(dim) if dim_rows is None else dim_rows
    return (facts.join(broadcast_if(dim, bound), "commodity_id", "inner")
                 .select(*PANEL_COLUMNS))


def _as_date(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("date")


def trailing_period(panel: DataFrame, as_of: str | dt.date | None = None,
                    years: int = 1) -> DataFrame:
    """Rows dated on or after ``as_of`` minus whole calendar years.

    There is no upper bound; 29 February maps to 28 February. ``as_of``
    defaults to today.
    """
    start = F.add_months(_as_date(as_of) if as_of is not None else F.current_date(),
                         -12 * years)
    return panel.where(F.col("price_date") >= start)


def select_panel(panel: DataFrame, commodities: Iterable[str] | DataFrame,
                 start: str | dt.date | None = None,
                 end: str | dt.date | None = None) -> DataFrame:
    """The dashboard filter: listed commodities in an inclusive date range.

    ``commodities`` is a list of names or a one-column DataFrame of names
    (matched exactly). With a missing start or end only the list applies;
    an empty list gives no rows.
    """
    if isinstance(commodities, DataFrame):
        names = commodities.select(F.col(commodities.columns[0]).alias("commodity")).distinct()
        out = panel.join(names, "commodity", "left_semi")
    else:
        names = list(commodities)
        out = panel.where(F.col("commodity").isin(names) if names else F.lit(False))
    if start is not None and end is not None:
        out = out.where(F.col("price_date").between(_as_date(start), _as_date(end)))
    return out.select(*panel.columns)


def date_bounds(panel: DataFrame) -> DataFrame:
    """Earliest and latest quote day; both null for an empty panel."""
    return panel.agg(F.min("price_date").alias("first_date"),
                     F.max("price_date").alias("last_date"))


def default_selection(panel: DataFrame, n: int = 4, days: int = 365) -> DataFrame:
    """The first ``n`` commodity names (code-point order) over the last
    ``days`` days before the latest date of the whole panel, inclusive."""
    first_names = (panel.select("commodity").distinct()
                        .orderBy("commodity").limit(n))
    last = panel.agg(F.max("price_date")).scalar()
    return (panel.join(F.broadcast(first_names), "commodity", "left_semi")
                 .where(F.col("price_date").between(F.date_sub(last, days), last))
                 .select(*PANEL_COLUMNS))


def distinct_members(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of ``cols``; a null is a value of its own."""
    return df.select(*cols).distinct()
