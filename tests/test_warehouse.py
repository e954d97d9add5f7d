"""Idempotent loads, constraint checks and the daily run on a small star."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from agriquote.plans import etl
from agriquote.schemas import COMMODITY_DIM, PRICE_FACTS, REGION_DIM
from agriquote.tables import read_table, table_path

RAW = "file_path string, line_no bigint, price_date string, commodity string, ticker string, " \
      "raw_price string, volume string, source string, collected_on string"


def new_star(spark, facts=(), dims=((1, "soja", "ZS=F", None),), regions=((1, "Chicago / CBOT", None),)):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(list(dims), COMMODITY_DIM).write.parquet(table_path(root, "commodity_dim"))
    spark.createDataFrame(list(regions), REGION_DIM).write.parquet(table_path(root, "region_dim"))
    spark.createDataFrame(list(facts), PRICE_FACTS).write.parquet(table_path(root, "price_facts"))
    return root


def raw_batch(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_reload_adds_nothing_and_revisions_are_ignored(spark):
    root = new_star(spark)
    first = raw_batch(spark, [("f1", 2, "2024-01-02", "soja", "ZS=F", "10.004", "5", "feed", "2024-01-03"),
                              ("f1", 3, "2024-01-03", "milho", "ZC=F", "4.5", "", "feed", "2024-01-03")])
    appended, report = etl.etl_daily_run(spark, first, root, "2024-01-03")
    assert report.facts_inserted == 2 and report.commodities_added == 1
    ids = {r.commodity: r.commodity_id for r in read_table(spark, root, "commodity_dim").collect()}
    assert ids == {"soja": 1, "milho": 2}
    second = raw_batch(spark, [("f2", 2, "2024-01-02", "soja", "ZS=F", "11", "5", "feed", "2024-01-04"),
                               ("f2", 3, "2024-01-03", "milho", "ZC=F", "4.5", "", "feed", "2024-01-04"),
                               ("f2", 4, "2024-01-04", "soja", "ZS=F", "12", "5", "feed", "2024-01-04")])
    _, report2 = etl.etl_daily_run(spark, second, root, "2024-01-04")
    assert report2.facts_inserted == 1 and report2.commodities_added == 0
    facts = read_table(spark, root, "price_facts")
    soja = {r.price_date: r.price for r in facts.where("commodity_id = 1").collect()}
    assert soja == {dt.date(2024, 1, 2): Decimal("10.00"), dt.date(2024, 1, 4): Decimal("12.00")}
    assert facts.select("price_id").distinct().count() == 3
    assert {r.commodity: r.commodity_id for r in read_table(spark, root, "commodity_dim").collect()} == ids
    _, report3 = etl.etl_daily_run(spark, second, root, "2024-01-04")
    assert report3.facts_inserted == 0


def test_rerun_after_an_interrupted_run_converges(spark):
    root = new_star(spark)
    batch = raw_batch(spark, [("f1", 2, "2024-01-02", "soja", "ZS=F", "10", "5", "feed", "2024-01-03"),
                              ("f1", 3, "2024-01-02", "trigo", "ZW=F", "6", "1", "feed", "2024-01-03")])
    clean, report = etl.clean_and_snapshot(spark, batch, f"{root}/processed", "2024-01-03")
    etl.load_dimensions(spark, clean, root, report)  # and here the first run stops
    assert report.commodities_added == 1
    _, second = etl.etl_daily_run(spark, batch, root, "2024-01-03")
    assert second.commodities_added == 0 and second.facts_inserted == 2
    assert etl.etl_daily_run(spark, batch, root, "2024-01-03")[1].facts_inserted == 0
    assert read_table(spark, root, "price_facts").count() == 2
    assert read_table(spark, root, "commodity_dim").count() == 2


def test_snapshot_is_replaced_on_rerun(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = raw_batch(spark, [("f1", 2, "2024-01-02", "soja", "T", "10", "5", "feed", "2024-01-03")])
    b = raw_batch(spark, [("f1", 2, "2024-01-05", "milho", "T", "10", "5", "feed", "2024-01-06")])
    etl.clean_and_snapshot(spark, a, root, "2024-01-03")
    snap, _ = etl.clean_and_snapshot(spark, b, root, "2024-01-03")
    assert [r.commodity for r in snap.collect()] == ["milho"]
    assert os.listdir(root) == ["run_date=2024-01-03"]


def test_load_refuses_an_over_long_name(spark):
    root = new_star(spark)
    batch = raw_batch(spark, [("f1", 2, "2024-01-02", "x" * 60, "T", "10", "5", "feed", "2024-01-03")])
    with pytest.raises(ValueError):
        etl.etl_daily_run(spark, batch, root, "2024-01-03")


def test_audit_counts(spark):
    raw = raw_batch(spark, [("f1", 2, "2024-01-02", "soja", "T", "10", "5", "feed", "d"),
                            ("f1", 3, "2024-01-02", "soja", "T", "11", "5", "feed", "d"),
                            ("f2", 2, "bad", "soja", "T", "11", "5", "feed", "d")])
    root = new_star(spark)
    got = {r.metric: r.value for r in etl.audit(raw, read_table(spark, root, "commodity_dim"),
                                                 read_table(spark, root, "region_dim"),
                                                 read_table(spark, root, "price_facts")).collect()}
    assert got == {"files": 2, "raw_rows": 3, "raw_commodities": 1, "dropped_incomplete": 1,
                   "duplicates_dropped": 1, "clean_rows": 1, "anomalies": 0, "facts_attempted": 1,
                   "facts_inserted": 1, "rows:soja": 1}


def test_clean_report_counts(spark):
    raw = raw_batch(spark, [("f1", 2, "2024-01-02", "soja", "T", "10", "5", "feed", "d"),
                            ("f1", 3, "2024-01-02", "soja", "T", "11", "5", "feed", "d"),
                            ("f1", 3, "2024-01-02", "soja", "T", "11", "5", "feed", "d"),
                            ("f2", 2, "bad", "soja", "T", "11", "5", "feed", "d"),
                            ("f2", 3, "2024-01-03", "soja", "T", "nan", "5", "feed", "d"),
                            ("f2", 4, "2024-01-03", "soja", "T", "-1", "5", "feed", "d")])
    snap, report = etl.clean_and_snapshot(spark, raw, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "2024-01-04")
    assert snap.count() == 2
    assert report.dropped_incomplete == 2 and report.extra["duplicates_dropped"] == 2
    assert report.anomalies == 1


def test_daily_run_into_a_new_star(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse"
    etl.create_star_schema(spark, root)
    assert read_table(spark, root, "price_facts").schema == PRICE_FACTS
    batch = raw_batch(spark, [("f1", 2, "2024-01-02", "soja", "ZS=F", "10", "5", "feed", "2024-01-03")])
    appended, report = etl.etl_daily_run(spark, batch, root, "2024-01-03")
    assert report.facts_inserted == 1 and report.regions_added == 1
    row = read_table(spark, root, "price_facts").first()
    assert (row.price_id, row.commodity_id, row.region_id) == (1, 1, 1)
    etl.create_star_schema(spark, root)
    assert read_table(spark, root, "price_facts").count() == 1


def test_processed_and_quarantined_rows_read_as_tables_of_their_own(spark):
    root = new_star(spark)
    batch = raw_batch(spark, [("f1", 2, "2024-01-02", "soja", "ZS=F", "10", "5", "feed", "2024-01-03"),
                              ("f1", 3, "2024-01-02", "soja", "ZS=F", "11", "5", "feed", "2024-01-03"),
                              ("f1", 4, "never", "soja", "ZS=F", "12", "5", "feed", "2024-01-03")])
    etl.etl_daily_run(spark, batch, root, "2024-01-03")
    assert spark.read.parquet(f"{root}/processed").count() == 1
    rejected = spark.read.parquet(f"{root}/processed-quarantine").collect()
    assert {(r.line_no, r.reason) for r in rejected} == {(3, "duplicate"), (4, "missing_date")}


def test_landed_files_load_into_a_new_warehouse_once(spark):
    landing, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    extra = [f"note{i}" for i in range(27)]
    with open(f"{landing}/a.csv", "w") as out:
        out.write(",".join(["price_date", *extra, "commodity", "raw_price", "volume"]) + "\n")
        out.write(",".join(["2024-01-02", *["x"] * 27, "corn", "4.5", "7"]) + "\n")
    with open(f"{landing}/b.csv", "w") as out:
        out.write("commodity,raw_price,price_date\nwheat,6,2024-01-02\ncorn,9,2024-01-02\n")
    _, report = etl.load_landed_files(spark, f"{landing}/*.csv", root, "2024-01-03")
    assert report.facts_inserted == 2
    rows = {r.commodity: (r.price, r.volume) for r in etl.stored_facts(spark, root).collect()}
    assert rows == {"corn": (Decimal("4.50"), Decimal("7.00")), "wheat": (Decimal("6.00"), None)}
    assert etl.load_landed_files(spark, f"{landing}/*.csv", root, "2024-01-03")[1].facts_inserted == 0
    with open(f"{landing}/c.csv", "w") as out:
        out.write("commodity,cost,price_date\nwheat,6,2024-01-02\n")
    with pytest.raises(Exception, match="no column raw_price"):
        etl.load_landed_files(spark, f"{landing}/*.csv", root, "2024-01-03")


def test_cleaned_quotes_are_stored_for_the_steps_of_a_load(spark):
    raw = raw_batch(spark, [("f1", 2, "2024-01-02", "soja", "ZS=F", "10", "5", "feed", "2024-01-03"),
                            ("f1", 3, "2024-01-02", " Soja", "ZS=F", "11", "5", "feed", "2024-01-03")])
    clean = etl.stored_clean_prices(spark, raw)
    assert [(r.commodity, r.price) for r in clean.collect()] == [("soja", 10.0)]
    assert clean.inputFiles() and all("cleaned-quotes" in f for f in clean.inputFiles())


def test_landed_files_are_parsed_once_a_load(spark, monkeypatch):
    landing, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{landing}/a.csv", "w") as out:
        out.write("commodity,raw_price,price_date\nwheat,6,2024-01-02\n")
    read = []
    monkeypatch.setattr(etl, "etl_daily_run", lambda spark, raw, *_: read.extend(raw.inputFiles()))
    etl.load_landed_files(spark, f"{landing}/*.csv", root, "2024-01-03")
    assert read and all(f.endswith(".parquet") for f in read)


def test_daily_run_parses_the_lines_once(spark, monkeypatch):
    root, parse, parsed = new_star(spark), etl.cleaning.parse_quotes, []
    monkeypatch.setattr(etl.cleaning, "parse_quotes", lambda *args: parsed.append(1) or parse(*args))
    batch = raw_batch(spark, [("f1", 2, "2024-01-02", "soja", "ZS=F", "10", "5", "feed", "2024-01-03"),
                              ("f1", 3, "2024-01-02 ", " Soja", "ZS=F", "11", "5", "feed", "2024-01-03")])
    etl.etl_daily_run(spark, batch, root, "2024-01-03")
    rejected = spark.read.parquet(f"{root}/processed-quarantine").select("price_date", "commodity", "raw_price", "reason")
    assert len(parsed) == 1 and [tuple(r) for r in rejected.collect()] == [("2024-01-02 ", " Soja", "11", "duplicate")]
