"""Streaming ingestion and alerts: restart safety and arrival-order independence."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F

from agriquote.operators import cleaning
from agriquote.schemas import RAW_LINES
from agriquote.streaming import alerts


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def lines(spark, rows):
    return spark.createDataFrame(rows, RAW_LINES)


def land(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(f"{folder}")


ROWS_LATE = [("s2", 2, "2024-01-02", "soja", "T", "11", "1", "f", "2024-01-03"),
             ("s2", 3, "2024-01-03", "soja", "T", "12", "1", "f", "2024-01-03")]
ROWS_EARLY = [("s1", 2, "2024-01-02", "Soja", "T", "10", "1", "f", "2024-01-02"),
              ("s1", 3, "2024-02-01", "soja", "T", "20", "", "f", "2024-01-02"),
              ("s1", 4, "bad", "soja", "T", "20", "", "f", "2024-01-02")]


def brute_alerts(rows, k=3.0):
    df = pd.DataFrame(rows, columns=["file_path", "line_no", "price"])
    seen, xs, out = set(), [], []
    for r in df.sort_values(["file_path", "line_no"]).itertuples():
        if len(xs) >= 2:
            m = sum(xs) / len(xs)
            sd = (sum((x - m) ** 2 for x in xs) / (len(xs) - 1)) ** 0.5
            if r.price > m + k * sd or r.price < m - k * sd:
                out.append(r.line_no)
        xs.append(r.price)
    return out


def test_a_price_text_is_parsed_before_it_is_rounded(spark):
    """Rounding names the price three times; the text must not be parsed as often."""
    plan = cleaning.coerce_numbers(lines(spark, ROWS_EARLY)).select("price")._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("RLIKE") <= 3
