"""The dashboard's figures for one selection, as one long table.

Each row is one value of a figure: ``(figure, commodity, price_date,
price_id, measure, value)``, with nulls where a key does not apply. The
figures are the headline KPIs, the basket change, the latest prices, the price
lines with their moving average, volume and price rankings, box-plot figures,
a 40-bin histogram and the anomalies with their limits. The selection is
checkpointed once (to the session's checkpoint folder), so the figures read it
instead of deriving it from the facts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriquote.operators import distribution, outliers, panel, selection
from agriquote.plans.common import selection_of

DASHBOARD_BINS = 40
KEYS = {"commodity": "string", "price_date": "date", "price_id": "bigint"}


def _figure(name: str, df: DataFrame, measures: list[str], prefix: str = "''") -> DataFrame:
    """One row per row of ``df`` and measure; ``prefix`` is an SQL expression
    put before the measure's name."""
    keys = [F.col(k) if k in df.columns else F.lit(None).cast(t).alias(k) for k, t in KEYS.items()]
    pairs = ", ".join(f"concat({prefix}, '{m}'), cast(`{m}` as double)" for m in measures)
    return df.select(F.lit(name).alias("figure"), *keys,
                     F.expr(f"stack({len(measures)}, {pairs}) as (measure, value)"))


def dashboard_figures(sel: DataFrame, groups_bound: int = outliers.NO_BOUND, n: int = 30) -> DataFrame:
    """All figures of the dashboard for the selection ``sel`` (panel rows)."""
    return reduce(DataFrame.unionByName, [
        _figure("kpi", selection.selection_kpis(sel), ["rows", "commodities", "avg_price"]),
        _figure("basket_change", selection.basket_change(sel, n), ["current_price", "base_price", "change_pct"]),
        _figure("latest_price", selection.latest_price(sel), ["price"]),
        _figure("price_line", selection.moving_average(sel, n), ["price", "ma"]),
        _figure("top_volume", selection.top_volume(sel, 5), ["total_volume"]),
        _figure("average_price_ranking", selection.average_price_ranking(sel), ["position", "avg_price"]),
        _figure("box", outliers.box_summary(sel, 1.5, groups_bound),
                ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]),
        _figure("histogram", distribution.price_histogram(sel, DASHBOARD_BINS, groups_bound),
                ["bin_start", "count", "mean_price"], "'bin ' || bin || ' '"),
        _figure("anomaly", outliers.selection_anomalies(sel, 3.0, groups_bound),
                ["price", "mean_price", "upper_limit", "lower_limit"]),
    ])


def run_dashboard_refresh(spark: SparkSession, root: str, **choice) -> DataFrame:
    """The dashboard for a selection, given as for ``selection_of``; by default
    the first four commodities over the last 365 days."""
    chosen, bound = selection_of(spark, root, **choice)
    if not choice:
        chosen = panel.default_selection(chosen, 4, 365)
    return dashboard_figures(chosen.checkpoint(eager=True), bound)
