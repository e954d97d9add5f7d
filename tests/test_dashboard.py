"""The dashboard table against figures worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from agriquote.plans.dashboard import dashboard_figures

PANEL = "price_id bigint, commodity string, ticker string, price_date date, price decimal(10,2), volume decimal(15,2)"


def test_every_figure_of_a_small_selection(spark):
    # Commodity a: eleven prices of 10, then 50; b: 2 and 4.
    prices = [("a", p) for p in [10] * 11 + [50]] + [("b", 2), ("b", 4)]
    rows = [(i, c, "T", dt.date(2024, 1, 1) + dt.timedelta(days=i), Decimal(p), Decimal(100 + i))
            for i, (c, p) in enumerate(prices)]
    table = dashboard_figures(spark.createDataFrame(rows, PANEL), n=2).collect()
    got = {}
    for r in table:
        got.setdefault(r.figure, {})[(r.commodity, r.price_id, r.measure)] = r.value
    assert got["kpi"] == {(None, None, "rows"): 14, (None, None, "commodities"): 2,
                          (None, None, "avg_price"): pytest.approx(166 / 14)}
    # Latest: 50 and 4; one row earlier: 10 and 2.
    assert got["basket_change"] == {(None, None, "current_price"): 27, (None, None, "base_price"): 6,
                                    (None, None, "change_pct"): 350}
    assert got["latest_price"] == {("a", None, "price"): 50, ("b", None, "price"): 4}
    line = got["price_line"]
    assert len(line) == 28 and line[("a", 11, "price")] == 50 and line[("a", 11, "ma")] == 30
    assert line[("b", 12, "ma")] is None and line[("b", 13, "ma")] == 3
    assert got["top_volume"] == {("a", None, "total_volume"): 1266, ("b", None, "total_volume"): 225}
    assert got["average_price_ranking"] == {
        ("b", None, "position"): 1, ("b", None, "avg_price"): 3,
        ("a", None, "position"): 2, ("a", None, "avg_price"): pytest.approx(160 / 12)}
    box = {m: v for (c, _, m), v in got["box"].items() if c == "a"}
    assert box == {"q1": 10, "median": 10, "q3": 10, "lower_whisker": 10, "upper_whisker": 10, "outliers": 1}
    bins = {m: v for (c, _, m), v in got["histogram"].items() if c == "a" and m.endswith("count")}
    assert len(bins) == 40 and bins["bin 0 count"] == 11 and bins["bin 39 count"] == 1 and sum(bins.values()) == 12
    # Mean 13.33, sample deviation 11.55: the limits are 47.97 and -21.31.
    assert got["anomaly"] == {("a", 11, "price"): 50, ("a", 11, "mean_price"): 13.33,
                              ("a", 11, "upper_limit"): 47.97, ("a", 11, "lower_limit"): -21.31}
