"""Gaps in series, and prices compared between sources, feeds and markets."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from agriquote.operators import cleaning, comparison, gaps
from agriquote.schemas import RAW_LINES

START = dt.date(2024, 7, 1)
HOME = "Chicago / CBOT"
FACT = "price_id long, commodity_id long, region_id long, price_date date, price decimal(10,2)"


def day(n: int) -> dt.date:
    return START + dt.timedelta(n)


def test_gaps_match_a_plain_search(spark):
    rng = random.Random(3)
    market = sorted(rng.sample(range(100), 60))
    priced = {f"crop {i}": {d for d in market if lo <= d < hi and rng.random() < share}
              for i, (lo, hi, share) in enumerate([(0, 100, .5), (20, 50, .9), (0, 100, 1), (70, 100, .3), (0, 10, .5)])}
    market = sorted(set().union(*priced.values()))
    rows = [(name, day(d), Decimal(1)) for name, days in priced.items() for d in days]
    rows += [("crop 1", day(99), None), ("unpriced", day(0), None)]
    expected = set()
    for name, days in priced.items():
        run = []
        for d in [*(m for m in market if m > min(days)), None]:
            if d is not None and d not in days:
                run.append(d)
            elif run:
                expected.add((name, day(run[0]), day(run[-1]), len(run), run[-1] == market[-1]))
                run = []
    got = gaps.quote_gaps(spark.createDataFrame(rows, "commodity string, price_date date, price decimal(10,2)")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert any(r.commodity == "crop 1" and r.ongoing for r in got)


def test_every_reconciliation_status(spark):
    bars = [("B", day(0), 5.005, day(9)), ("A", day(0), 9.0, day(8)), ("A", day(0), 7.0, day(9)), ("A", day(0), 6.0, day(9)),
            ("A", day(1), 5.125, day(9)), ("A", day(2), float("nan"), day(9)), ("A", day(3), 5.0, day(9)),
            ("A", day(5), 5.0, day(9)), ("?", day(6), 5.0, day(9))]
    facts = [(5, 1, 1, day(0), Decimal("6")), (6, 1, 1, day(0), Decimal("8")), (1, 1, 2, day(0), Decimal("1")),
             (2, 1, 1, day(0), None), (7, 1, 1, day(1), Decimal("5.12")), (8, 1, 1, day(2), Decimal("4")),
             (9, 1, 1, day(6), Decimal("4")), (10, 2, 1, day(1), Decimal("4"))]
    out = comparison.vendor_reconciliation(
        spark.createDataFrame(bars, "ticker string, bar_date date, close double, fetched_on date"),
        spark.createDataFrame([("A", "oats"), ("B", "oats"), ("C", "rice")], "ticker string, commodity string"),
        spark.createDataFrame(facts, FACT),
        spark.createDataFrame([(1, "oats"), (2, "rice")], "commodity_id long, commodity string"),
        spark.createDataFrame([(1, HOME), (2, HOME + " ")], "region_id long, region string"))
    got = {(r.price_date - START).days: (r.vendor_price and float(r.vendor_price), r.stored_price and float(r.stored_price),
                                         r.difference and float(r.difference), r.status) for r in out.collect()}
    assert got == {0: (6.0, 6.0, Decimal(0), "equal"), 1: (5.13, 5.12, -0.01, "different"),
                   2: (None, 4.0, None, "stored_only"), 3: (5.0, None, None, "vendor_only"),
                   5: (5.0, None, None, "vendor_only")}


def basis(spark, rows):
    return comparison.regional_basis(
        spark.createDataFrame([(i, 1, region, day(d), price and Decimal(price)) for i, (region, d, price) in enumerate(rows)], FACT),
        spark.createDataFrame([(1, "oats")], "commodity_id long, commodity string"),
        spark.createDataFrame([(1, HOME), (2, " Santos "), (3, "Paris")], "region_id long, region string")).collect()


def test_basis_uses_days_with_both_prices(spark):
    out = basis(spark, [(1, 0, "10"), (2, 0, "10.01"), (2, 0, "99"), (1, 1, "20"), (2, 1, "20"), (2, 2, "50"), (1, 3, "7"),
                        (3, 4, "7"), (1, 40, "4"), (2, 40, "3"), (2, 1, None)])
    got = sorted((r.region, r.month.month, r.days, str(r.avg_basis), round(r.basis_pct, 6)) for r in out)
    assert got == [(" Santos ", 7, 2, "0.01", 0.033333), (" Santos ", 8, 1, "-1.00", -25.0)]


def test_basis_without_a_divisor_is_null(spark):
    out, = basis(spark, [(1, 0, "5"), (1, 1, "-5"), (2, 0, "6"), (2, 1, "6")])
    assert (out.days, str(out.avg_basis), out.basis_pct) == (2, "6.00", None)


# (file, line, day, ticker, price, feed) of made-up quote lines.
A, B = comparison.FEED_SPELLINGS
QUOTES = [("f1", 2, 1, "X", "5", A), ("f1", 3, 1, "X", "6", B), ("f2", 2, 1, "X", "6", A),
          ("f1", 4, 2, "X", "5", A), ("f1", 5, 2, "X", "5", B), ("f1", 6, 2, "Y", "7", B),
          ("f1", 7, 3, "X", "5", A), ("f1", 8, 3, None, "5", B),
          ("f1", 9, 4, "X", "5", A), ("f1", 10, 4, "X", "6", "other"),
          ("f1", 11, 5, "X", "5", A), ("f1", 12, 5, None, "8", B), ("f1", 13, 5, None, "9", A)]


def disagreement(spark, rows):
    parsed = cleaning.parse_quotes(spark.createDataFrame(
        [(f, n, f"2024-07-0{d}", "oats", t, p, s) for f, n, d, t, p, s in rows],
        "file_path string, line_no long, price_date string, commodity string, ticker string, raw_price string, source string"))
    return sorted(tuple(r)[1:] for r in comparison.source_disagreement(parsed).collect())


def test_feeds_differ_by_their_sets_of_prices(spark):
    expected = [(day(0), 5.0, 6.0, 1, 0, True), (day(1), 5.0, 5.0, 0, 1, False), (day(4), 5.0, 8.0, 2, 1, True)]
    assert disagreement(spark, QUOTES) == expected
    assert disagreement(spark, QUOTES * 3) == expected


def test_feed_lines_are_spread_evenly_and_parsed_once(spark):
    raw = spark.createDataFrame([("f", 2, "2024-01-02", "soja", "T", "1", "1", "s", "2024-01-03")], RAW_LINES)
    plan = comparison.source_disagreement(cleaning.parse_quotes(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions" in plan
    assert not [step for step in plan.splitlines() if "Filter" in step and "RLIKE" in step]
