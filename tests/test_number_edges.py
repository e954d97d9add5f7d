"""Number text, flags and statistics at the edges of their ranges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agriquote.functions.rounding import half_even
from agriquote.functions.text import parse_plain_number
from agriquote.operators import cleaning, distribution, outliers, selection

PANEL = "price_id bigint, commodity string, ticker string, price_date date, price decimal(10,2), volume decimal(15,2)"


def panel(spark, prices, commodity="corn"):
    start = dt.date(2024, 1, 1)
    return spark.createDataFrame([(i, commodity, "T", start + dt.timedelta(i), None if p is None else Decimal(str(p)), None)
                                  for i, p in enumerate(prices)], PANEL)


def test_number_text(spark):
    df = spark.createDataFrame([("12\n",), ("1e305",), ("12.00005",)], "t string")
    out = [r[0] for r in df.select(half_even(parse_plain_number("t"), 4)).collect()]
    assert out == [None, 1e305, 12.0]


def test_large_price_is_not_flagged(spark):
    df = spark.createDataFrame([("a", 1e30), ("b", -1.0), ("c", 0.1), ("c", 0.1), ("c", 0.1)], "commodity string, price double")
    assert {(r.commodity, r.is_anomaly) for r in cleaning.flag_anomalies(df).collect()} == {
        ("a", False), ("b", True), ("c", False)}


@pytest.mark.parametrize("level", [0, 45_000, 1_000_000])
def test_regimes_do_not_depend_on_the_price_level(spark, level):
    cents = [level * 100 + c for c in (0, 1, 2, 10, 11)]
    row = distribution.price_regimes(panel(spark, [Decimal(c) / 100 for c in cents])).first()

    def spread(part):
        return sum(c * c for c in part) - sum(part) ** 2 / len(part) if part else 0
    shifted = [c - cents[0] for c in cents]
    best = min(range(1, 5), key=lambda k: spread(shifted[:k]) + spread(shifted[k:]))
    assert row.threshold == Decimal(cents[best - 1]) / 100 and row.low_count == best


def test_totals_of_empty_and_unpriced_panels(spark):
    empty = panel(spark, [1]).where(F.lit(False))
    assert [tuple(r) for r in outliers.outlier_counts(empty).collect()] == [(None, 0)]
    assert selection.basket_change(empty).count() == 0
    assert tuple(selection.basket_change(panel(spark, [None, None])).first()) == (None, None, None)
