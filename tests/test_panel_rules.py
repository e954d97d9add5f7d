"""Panel analyses on small hand-built panels with known answers."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from agriquote.functions.ordering import positions, ranked
from agriquote.operators import distribution, outliers, panel, selection
from agriquote.plans import dashboard, reports
from agriquote.plans.common import panel_of

PANEL = "price_id bigint, commodity string, ticker string, price_date date, price decimal(10,2), volume decimal(15,2)"
D0 = dt.date(2024, 1, 1)


def make_panel(spark, series: dict[str, list], start=D0, step_days=1, volume=Decimal("1")):
    rows, pid = [], 1
    for name, prices in series.items():
        for i, p in enumerate(prices):
            rows.append((pid, name, name.upper(), start + dt.timedelta(days=i * step_days),
                         None if p is None else Decimal(str(p)), volume))
            pid += 1
    return spark.createDataFrame(rows, PANEL)


def test_below_limit_anomaly_with_its_lower_limit(spark):
    facts = spark.createDataFrame(
        [(i + 1, 1, 1, D0 + dt.timedelta(days=i), Decimal("1000" if i < 20 else "1"), None, "s")
         for i in range(21)],
        "price_id bigint, commodity_id bigint, region_id bigint, price_date date, "
        "price decimal(10,2), volume decimal(15,2), source string")
    dim = spark.createDataFrame([(1, "a", "A", None)], "commodity_id bigint, commodity string, ticker string, unit string")
    out = outliers.anomaly_report(facts, dim).collect()
    assert len(out) == 1 and out[0].anomaly_type == "below_limit"
    assert out[0].lower_limit == Decimal("298.43")


def test_lone_negative_price_rules(spark):
    facts = spark.createDataFrame([(1, 1, 1, D0, Decimal("-5"), None, "s")],
                                  "price_id bigint, commodity_id bigint, region_id bigint, price_date date, "
                                  "price decimal(10,2), volume decimal(15,2), source string")
    dim = spark.createDataFrame([(1, "a", "A", None)], "commodity_id bigint, commodity string, ticker string, unit string")
    rep = outliers.anomaly_report(facts, dim).collect()
    assert rep[0].anomaly_type == "negative_price" and rep[0].upper_limit is None
    pan = panel.price_panel(facts, dim)
    assert outliers.selection_anomalies(pan).count() == 0


def test_quartiles_whiskers_and_outliers(spark):
    p = make_panel(spark, {"a": [1, 2, 3, 4, 100]})
    box = outliers.box_summary(p).first()
    assert (box.q1, box.median, box.q3) == (2.0, 3.0, 4.0)
    assert (box.lower_whisker, box.upper_whisker, box.outliers) == (1.0, 4.0, 1)
    desc = distribution.describe_prices(p).first()
    assert desc.stddev == 43.62
    assert [r.price for r in outliers.iqr_outliers(p).collect()] == [Decimal("100.00")]
    counts = {r.commodity: r.outliers for r in outliers.outlier_counts(p).collect()}
    assert counts == {"a": 1, None: 1}


def test_histogram_edges_and_counts(spark):
    h = distribution.price_histogram(make_panel(spark, {"a": [1, 2, 3, 4, 100]}), bins=3).orderBy("bin").collect()
    assert [r.bin_start for r in h] == [1.0, 34.0, 67.0]
    assert h[-1].bin_end == 100.0
    assert [r["count"] for r in h] == [4, 0, 1]


def test_histogram_of_a_constant_series(spark):
    h = distribution.price_histogram(make_panel(spark, {"a": [5, 5, 5]}), bins=30).orderBy("bin").collect()
    assert h[0].bin_start == 4.5 and h[-1].bin_end == 5.5
    assert [r.bin for r in h if r["count"] > 0] == [15]
    assert sum(r["count"] for r in h) == 3


def test_moving_average_counts_rows(spark):
    p = make_panel(spark, {"a": list(range(1, 32))})
    ma = [r.ma for r in selection.moving_average(p, 30).orderBy("price_date").collect()]
    assert ma[:29] == [None] * 29 and ma[29:] == [15.5, 16.5]


@pytest.mark.parametrize("block", [30, 31, 45, 64])
def test_moving_average_blocks_match_a_plain_window(spark, block):
    rng = random.Random(7)
    series = {n: [None if rng.random() < 0.05 else round(rng.uniform(1, 100), 2) for _ in range(rng.randint(5, 200))]
              for n in ("a", "b", "c")}
    p = make_panel(spark, series)
    got = {r.price_id: r.ma for r in selection.moving_average(p, 30, block_rows=block).collect()}
    pdf = p.toPandas().sort_values(["commodity", "price_date", "price_id"])
    for _, g in pdf.groupby("commodity"):
        cs = [None if v is None or v != v else int(v * 100) for v in g["price"].astype(object)]
        for i, pid in enumerate(g["price_id"]):
            frame = cs[max(0, i - 29): i + 1]
            want = sum(frame) / 3000.0 if len(frame) == 30 and None not in frame else None
            assert got[pid] == want


def test_positions_match_row_number(spark):
    rows = [(i, random.Random(i).choice("abc"), D0 + dt.timedelta(days=random.Random(i * 7).randint(0, 9)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "price_id bigint, commodity string, price_date date")
    got = {r.price_id: (r._pos, r._size) for r in
           positions(df, ["commodity"], ["price_date"], ["price_id"], with_size=True).collect()}
    pdf = pd.DataFrame(rows, columns=["price_id", "commodity", "price_date"]).sort_values(
        ["commodity", "price_date", "price_id"])
    pdf["pos"] = pdf.groupby("commodity").cumcount() + 1
    pdf["size"] = pdf.groupby("commodity")["price_id"].transform("count")
    assert got == {r.price_id: (r.pos, r.size) for r in pdf.itertuples()}


def test_basket_change_with_a_short_series(spark):
    p = make_panel(spark, {"a": list(range(1, 36)), "b": [13]})
    out = selection.basket_change(p, 30).first()
    assert (out.current_price, out.base_price, out.change_pct) == (24.0, 6.0, 300.0)


def test_basket_change_without_a_base_and_empty(spark):
    p = make_panel(spark, {"a": [1, 2, 3]})
    assert selection.basket_change(p, 30).first().change_pct is None
    assert selection.basket_change(p.where(F.lit(False)), 30).count() == 0


def test_nth_latest_counts_null_prices(spark):
    p = make_panel(spark, {"a": [7] + [None] * 29, "b": [1] * 29})
    out = selection.nth_latest_price(p, 30).collect()
    assert [(r.commodity, r.price) for r in out] == [("a", Decimal("7.00"))]


def test_latest_price_skips_nulls(spark):
    p = make_panel(spark, {"a": [1, 2, None]})
    assert selection.latest_price(p).first().price == Decimal("2.00")


def test_trailing_period_and_default_selection_differ_over_a_leap_day(spark):
    p = make_panel(spark, {"a": [1] * 420}, start=dt.date(2024, 1, 20))
    t = panel.trailing_period(p, "2025-02-28", 1)
    assert t.agg(F.min("price_date")).first()[0] == dt.date(2024, 2, 28)
    d = panel.default_selection(p.where(F.col("price_date") <= F.lit("2025-02-28").cast("date")), 4, 365)
    assert d.agg(F.min("price_date")).first()[0] == dt.date(2024, 2, 29)


def test_minmax_normalize_range_and_constant(spark):
    p = make_panel(spark, {"a": [1, 5, 3, None], "b": [2, 2]})
    out = {(r.commodity, r.price_id): r.normalized for r in distribution.minmax_normalize(p).collect()}
    vals = [v for (c, _), v in out.items() if c == "a" and v is not None]
    assert min(vals) == 0.0 and max(vals) == 100.0 and 50.0 in vals
    assert all(v is None for (c, _), v in out.items() if c == "b")


def brute_regime(prices):
    xs = sorted(prices)
    distinct = sorted(set(xs))
    if len(distinct) < 2:
        return distinct[0], len(xs), 0
    best = None
    for t in distinct[:-1]:
        lo = [x for x in xs if x <= t]
        hi = [x for x in xs if x > t]
        sse = sum((x - sum(lo) / len(lo)) ** 2 for x in lo) + sum((x - sum(hi) / len(hi)) ** 2 for x in hi)
        if best is None or sse < best[0] - 1e-9:
            best = (sse, t, len(lo), len(hi))
    return best[1], best[2], best[3]


def test_price_regimes_match_brute_force(spark):
    rng = random.Random(3)
    series = {"a": [round(rng.choice([rng.gauss(10, 1), rng.gauss(30, 2)]), 2) for _ in range(60)],
              "b": [5.0] * 4, "c": [1, 2, 3], "d": [round(rng.uniform(0, 100), 2) for _ in range(40)]}
    got = {r.commodity: (float(r.threshold), r.low_count, r.high_count)
           for r in distribution.price_regimes(make_panel(spark, series)).collect()}
    for name, prices in series.items():
        t, nl, nh = brute_regime([float(Decimal(str(p))) for p in prices])
        assert got[name] == (t, nl, nh)


def test_approximate_quartiles_are_within_rank_error(spark):
    rng = random.Random(5)
    prices = [round(rng.uniform(1, 1000), 2) for _ in range(3000)]
    out = distribution.approx_describe_prices(make_panel(spark, {"a": prices})).first()
    xs = sorted(prices)
    n = len(xs)
    for p, v in ((0.25, out.q1), (0.5, out.median), (0.75, out.q3)):
        ranks = [i for i, x in enumerate(xs) if x == v]
        assert ranks and min(abs(r - p * (n - 1)) for r in ranks) <= 0.01 * n
    assert out.n == n and out.min == Decimal(str(xs[0])) and out.max == Decimal(str(xs[-1]))


def test_active_series_counts(spark):
    series = {f"s{i}": [1.0] * 40 for i in range(30)}
    out = {r.month: r.active for r in distribution.approx_active_series(make_panel(spark, series)).collect()}
    assert all(abs(v - 30) <= 1.5 for v in out.values()) and len(out) == 2


def test_ranked_numbers_all_rows_across_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("other"))
    rows = ranked(df, [F.col("v").desc()], "pos").collect()
    assert len(rows) == 5000 and all(r.pos == 5000 - r.v for r in rows)
    assert ranked(df.where("v < 0"), ["v"], "pos").count() == 0


def test_reports_for_another_date_and_selection(spark, sf001):
    panel = panel_of(spark, sf001)[0]
    early, late = (reports.run_trailing_period(spark, sf001, as_of=day).count() for day in ("2023-11-29", "2024-11-29"))
    assert early == panel.where("price_date >= '2022-11-29'").count() > late
    name = panel.agg(F.min("commodity")).first()[0]
    chosen = {"commodities": [name], "start": "2024-02-01", "end": "2024-03-31"}
    expected = panel.where((F.col("commodity") == name) & F.col("price_date").between("2024-02-01", "2024-03-31")).count()
    assert reports.run_selection_kpis(spark, sf001, **chosen).first().rows == expected > 0
    kpis = dashboard.run_dashboard_refresh(spark, sf001, **chosen).where("figure = 'kpi' and measure = 'rows'")
    assert kpis.first().value == expected


def test_selection_kpis_of_empty_selection(spark):
    p = make_panel(spark, {"a": [1]}).where(F.lit(False))
    r = selection.selection_kpis(p).first()
    assert (r.rows, r.commodities, r.avg_price) == (0, 0, None)
