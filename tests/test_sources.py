"""Landed CSV snapshots, exports, the partitioned layout and JDBC."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from agriquote.sources import  vendor


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_bars_to_quotes_drops_unknown_tickers(spark):
    bars = spark.createDataFrame([("ZS=F", dt.date(2024, 1, 2), None, 5, dt.date(2024, 1, 3)),
                                  ("OLD", dt.date(2024, 1, 2), 2.0, 5, dt.date(2024, 1, 3))],
                                 "ticker string, bar_date date, close double, volume bigint, fetched_on date")
    cat = spark.createDataFrame([("ZS=F", "soybeans")], "ticker string, commodity string")
    out = vendor.bars_to_quotes(bars, cat).collect()
    assert len(out) == 1 and out[0].raw_price is None and out[0].commodity == "soybeans"
    no_volume = vendor.bars_to_quotes(bars.drop("volume"), cat).first()
    assert no_volume.volume is None


def test_union_fills_missing_columns(spark):
    a = spark.createDataFrame([("x", "1")], "commodity string, raw_price string")
    b = spark.createDataFrame([("T",)], "ticker string")
    out = vendor.union_batches([a, b])
    assert out.columns == ["commodity", "raw_price", "ticker"] and out.count() == 2
