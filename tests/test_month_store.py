"""Facts stored by month: loads and statistics that touch only the months they need."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest

from agriquote.operators import statistics
from agriquote.operators.panel import price_panel

QUOTES = "file_path string, line_no long, price_date string, commodity string, raw_price string, volume string"


def fact(number: int, commodity: int, day: dt.date, price: str | None, volume: str | None = "1") -> tuple:
    return number, commodity, 1, day, price and Decimal(price), volume and Decimal(volume), "desk"


def files(root: str) -> dict[str, float]:
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def quotes(spark):
    return spark.createDataFrame([("f", 2, "2024-03-04", "oats", "99", "1"), ("f", 3, "2024-05-07", "Oats", "30", "2"),
                                  ("f", 4, "2024-05-08", "rice", "7", None), ("f", 5, "2024-06-03", "oats", "40", "3")], QUOTES)


def test_trailing_figures_within_their_error(spark):
    """40,000 made-up prices in three months, far more than the sketches hold."""
    panel = spark.range(40_000).selectExpr(
        "'oats' as commodity", "date_add(date'2023-11-20', cast(id % 60 as int)) as price_date",
        "cast(pmod(xxhash64(id), 9000) / 100.00 as decimal(10,2)) as price").unionByName(
        spark.createDataFrame([("oats", dt.date(2022, 12, 31), Decimal(-5)), ("oats", dt.date(2025, 1, 1), None)],
                              "commodity string, price_date date, price decimal(10,2)")).persist()
    rows = [(r.price_date.year * 12 + r.price_date.month, float(r.price)) for r in panel.where("price is not null").collect()]
    found = statistics.trailing_statistics(statistics.monthly_statistics(panel)).collect()
    assert len(found) == 4
    for r in found:
        month = r.month.year * 12 + r.month.month
        prices = np.sort([p for m, p in rows if month - 12 < m <= month])
        assert (r.n, float(r.min), float(r.max)) == (len(prices), prices[0], prices[-1])
        assert r["mean"] == pytest.approx(prices.mean())
        for value, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            places = np.flatnonzero(prices == float(value))
            assert len(places) and abs(places - p * (len(prices) - 1)).min() <= 1 + 0.01 * len(prices)
