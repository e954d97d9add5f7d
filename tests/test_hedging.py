"""Favourable days and their windows, against a plain search over the days before."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from agriquote.operators import hedging

START = dt.date(2020, 1, 1)


def prices_of(seed: int) -> dict[int, int]:
    """A made-up series with gaps, ties and swings: day number to cents."""
    rng = random.Random(seed)
    return {day: 1000 + 10 * rng.randint(-20, 20) + day // 3 for day in range(900) if rng.random() < 0.6}


def plain_favourable(series: dict[int, int], day: int) -> bool:
    before = sorted(series[d] for d in series if day - 365 <= d < day)
    if day < min(series) + 365 or not before:
        return False
    at = Fraction(3 * (len(before) - 1), 4)
    low, high = before[int(at)], before[min(int(at) + 1, len(before) - 1)]
    return series[day] > low + (at - int(at)) * (high - low)


def as_table(spark, many: dict[str, dict[int, int]]):
    return spark.createDataFrame(
        [(name, START + dt.timedelta(day), Decimal(cents) / 100) for name, series in many.items() for day, cents in series.items()],
        "commodity string, price_date date, price decimal(10,2)")


@pytest.fixture(scope="module")
def many():
    return {f"crop {i}": prices_of(i) for i in range(6)} | {"young": {d: 100 + d for d in range(300)}}


def test_days_match_a_plain_search(spark, many):
    got = {(r.commodity, (r.price_date - START).days): r.favourable
           for r in hedging.favourable_days(as_table(spark, many)).collect()}
    assert got == {(name, day): plain_favourable(series, day) for name, series in many.items() for day in series}
    assert any(got.values())


def test_later_prices_change_no_earlier_day(spark, many):
    until = {name: {d: c for d, c in series.items() if d < 600} for name, series in many.items()}
    early = hedging.favourable_days(as_table(spark, until))
    assert early.exceptAll(hedging.favourable_days(as_table(spark, many))).isEmpty()


def test_windows_are_the_longest_runs(spark, many):
    expected = set()
    for name, series in many.items():
        run = []
        for day in [*sorted(series), None]:
            if day is not None and plain_favourable(series, day):
                run.append(day)
            elif run:
                best = max(run, key=lambda d: (series[d], -d))
                expected.add((name, run[0], run[-1], len(run), series[best], best))
                run = []
    got = {(r.commodity, (r.start_date - START).days, (r.end_date - START).days, r.days, int(r.best_price * 100),
            (r.best_date - START).days) for r in hedging.hedge_windows(as_table(spark, many)).collect()}
    assert got == expected


def test_the_smallest_id_with_a_price_stands_for_the_day(spark):
    day = dt.date(2021, 3, 1)
    panel = spark.createDataFrame([(9, "oats", day, Decimal("3")), (4, "oats", day, None), (7, "oats", day, Decimal("2"))],
                                  "price_id long, commodity string, price_date date, price decimal(10,2)")
    assert [r.price for r in hedging.daily_prices(panel).collect()] == [Decimal("2")]


def test_no_prices_give_no_windows(spark):
    assert hedging.hedge_windows(as_table(spark, {"a": {}})).isEmpty()
