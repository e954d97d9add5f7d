"""Trend, ranking and dashboard reports over a warehouse folder.

Reports about a trailing period take its last day as ``as_of``. Those about a
selection take ``commodities``, ``start`` and ``end`` by name, as
``selection_of`` does, and cover the whole panel without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriquote.functions.joins import row_bound
from agriquote.operators import (analytics, comparison, distribution, gaps, hedging, outliers, price_floor, selection,
                                 trends, warehouse)
from agriquote.operators import panel as P
from agriquote.plans.common import AS_OF, panel_of, selection_of
from agriquote.tables import read_table


def run_price_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel_of(spark, root)[0]


def run_monthly_average(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_average(panel_of(spark, root)[0])


def run_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_summary(panel_of(spark, root)[0])


def run_monthly_change(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_change(panel_of(spark, root)[0])


def run_top_traded_last_year(spark: SparkSession, root: str, as_of: str = AS_OF, n: int = 5) -> DataFrame:
    return trends.top_traded_last_year(panel_of(spark, root)[0], as_of, n)


def run_price_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return trends.price_seasonality(panel_of(spark, root)[0])


def run_volume_weighted_monthly_price(spark: SparkSession, root: str) -> DataFrame:
    return trends.volume_weighted_monthly_price(panel_of(spark, root)[0])


def run_monthly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_ohlc(panel_of(spark, root)[0])


def run_monthly_volatility_ranking(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_volatility_ranking(trends.monthly_change(panel_of(spark, root)[0]))


def run_trailing_period(spark: SparkSession, root: str, as_of: str = AS_OF, years: int = 1) -> DataFrame:
    return P.trailing_period(panel_of(spark, root)[0], as_of, years)


def run_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return P.date_bounds(panel_of(spark, root)[0])


def run_default_selection(spark: SparkSession, root: str) -> DataFrame:
    return P.default_selection(panel_of(spark, root)[0], 4, 365)


def run_select_panel(spark: SparkSession, root: str) -> DataFrame:
    """Soybeans plus every commodity whose name starts with 'co', first half
    of 2024 - the dashboard's drill-down filter."""
    panel = panel_of(spark, root)[0]
    dim = read_table(spark, root, "commodity_dim")
    names = dim.where((F.col("commodity") == "soybeans")
                      | F.col("commodity").startswith("co")).select("commodity")
    return P.select_panel(panel, names, "2024-01-01", "2024-06-30")


# --- outliers and distributions -------------------------------------------

def run_attach_group_stats(spark: SparkSession, root: str) -> DataFrame:
    panel, bound = panel_of(spark, root)
    return outliers.attach_group_stats(panel, bound)


def run_anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    facts = read_table(spark, root, "price_facts")
    dim = read_table(spark, root, "commodity_dim")
    return outliers.anomaly_report(facts, dim, 3.0, row_bound(dim))


def run_selection_anomalies(spark: SparkSession, root: str, **choice) -> DataFrame:
    panel, bound = selection_of(spark, root, **choice)
    return outliers.selection_anomalies(panel, 3.0, bound)


def run_iqr_outliers(spark: SparkSession, root: str, **choice) -> DataFrame:
    panel, bound = selection_of(spark, root, **choice)
    return outliers.iqr_outliers(panel, 1.5, bound)


def run_outlier_counts(spark: SparkSession, root: str, **choice) -> DataFrame:
    panel, bound = selection_of(spark, root, **choice)
    return outliers.outlier_counts(panel, 1.5, bound)


def run_box_summary(spark: SparkSession, root: str, **choice) -> DataFrame:
    panel, bound = selection_of(spark, root, **choice)
    return outliers.box_summary(panel, 1.5, bound)


def run_describe_prices(spark: SparkSession, root: str, **choice) -> DataFrame:
    return distribution.describe_prices(selection_of(spark, root, **choice)[0])


def run_price_histogram(spark: SparkSession, root: str, **choice) -> DataFrame:
    panel, bound = selection_of(spark, root, **choice)
    return distribution.price_histogram(panel, 30, bound)


def run_minmax_normalize(spark: SparkSession, root: str, **choice) -> DataFrame:
    panel, bound = selection_of(spark, root, **choice)
    return distribution.minmax_normalize(panel, bound)


def run_approx_describe_prices(spark: SparkSession, root: str) -> DataFrame:
    return distribution.approx_describe_prices(panel_of(spark, root)[0])


def run_approx_active_series(spark: SparkSession, root: str) -> DataFrame:
    return distribution.approx_active_series(panel_of(spark, root)[0])


def run_price_regimes(spark: SparkSession, root: str) -> DataFrame:
    return distribution.price_regimes(panel_of(spark, root)[0])


# --- selection figures -----------------------------------------------------

def run_selection_kpis(spark: SparkSession, root: str, **choice) -> DataFrame:
    return selection.selection_kpis(selection_of(spark, root, **choice)[0])


def run_moving_average(spark: SparkSession, root: str, **choice) -> DataFrame:
    return selection.moving_average(selection_of(spark, root, **choice)[0], 30)


def run_latest_price(spark: SparkSession, root: str, **choice) -> DataFrame:
    return selection.latest_price(selection_of(spark, root, **choice)[0])


def run_nth_latest_price(spark: SparkSession, root: str, **choice) -> DataFrame:
    return selection.nth_latest_price(selection_of(spark, root, **choice)[0], 30)


def run_basket_change(spark: SparkSession, root: str, **choice) -> DataFrame:
    return selection.basket_change(selection_of(spark, root, **choice)[0], 30)


def run_top_volume(spark: SparkSession, root: str, **choice) -> DataFrame:
    return selection.top_volume(selection_of(spark, root, **choice)[0], 5)


def run_average_price_ranking(spark: SparkSession, root: str, **choice) -> DataFrame:
    return selection.average_price_ranking(selection_of(spark, root, **choice)[0])


def run_price_series(spark: SparkSession, root: str, **choice) -> DataFrame:
    return selection.price_series(selection_of(spark, root, **choice)[0])


# --- trends, co-movement, forecasts ----------------------------------------

def run_price_trend_slope(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.price_trend_slope(panel_of(spark, root)[0], as_of)


def run_period_change_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analytics.period_change_ranking(panel_of(spark, root)[0])


def run_commodity_correlation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.commodity_correlation(panel_of(spark, root)[0])


def run_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_forecast(panel_of(spark, root)[0])


def run_integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.integrity_violations(read_table(spark, root, "price_facts"),
                                          read_table(spark, root, "commodity_dim"),
                                          read_table(spark, root, "region_dim"))


def run_hedge_windows(spark: SparkSession, root: str) -> DataFrame:
    """Periods of favourable selling prices, each day judged by the year before it."""
    return hedging.hedge_windows(hedging.daily_prices(panel_of(spark, root)[0]))


def run_monthly_price_floor(spark: SparkSession, root: str) -> DataFrame:
    """How low each month's mean price was to be expected, and whether it fell lower."""
    return price_floor.monthly_price_floor(hedging.daily_prices(panel_of(spark, root)[0]))


def run_quote_gaps(spark: SparkSession, root: str) -> DataFrame:
    return gaps.quote_gaps(panel_of(spark, root)[0])


def run_vendor_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return comparison.vendor_reconciliation(*(read_table(spark, root, name) for name in (
        "vendor_bars", "instruments", "price_facts", "commodity_dim", "region_dim")))


def run_regional_basis(spark: SparkSession, root: str) -> DataFrame:
    return comparison.regional_basis(*(read_table(spark, root, name) for name in (
        "price_facts", "commodity_dim", "region_dim")))
