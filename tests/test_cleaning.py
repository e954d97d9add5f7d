"""Cleaning: whole rows from landed lines, and the parsing edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agriquote.schemas import RAW_LINES
from agriquote.operators import cleaning

UNIT_SCHEMA = "commodity string, ticker string, price_date string, raw_price double, volume bigint, source string"


def clean(spark, rows, schema=UNIT_SCHEMA):
    return cleaning.clean_prices(spark.createDataFrame(rows, schema)).collect()


LANDED = "file_path string, line_no bigint, price_date string, commodity string, raw_price string, volume string"


def test_spellings_on_different_days_form_one_series(spark):
    names = ["Rough Rice", "ROUGH RICE", "  rough rice", "rough rice\t"]
    out = clean(spark, [(n, "ZR", f"2023-08-{d:02d}", 15.0 + d, 40, "desk") for d, n in enumerate(names, 7)])
    assert {(r.commodity, r.price_date.day, r.price) for r in out} == {("rough rice", d, 15.0 + d) for d in range(7, 11)}


def test_landed_text_becomes_one_typed_row(spark):
    row, = clean(spark, [("s1.csv", 2, "2023-08-07 17:30:00", "Oats", "3.456789e2", "18.0")], LANDED)
    assert row.asDict() == {"commodity": "oats", "ticker": None, "region": "Chicago / CBOT",
                            "price_date": dt.date(2023, 8, 7), "price": 345.6789, "volume": 18.0,
                            "is_anomaly": False, "source": None}


def test_only_a_missing_volume_is_forgiven(spark):
    out = clean(spark, [("s1.csv", 2, "2023-08-07", "oats", "340", None), ("s1.csv", 3, None, "oats", "341", "5"),
                        ("s1.csv", 4, "2023-08-09", "oats", None, "5"), ("s1.csv", 5, "2023-08-10", None, "343", "5")],
                LANDED)
    assert [(r.price, r.volume) for r in out] == [(340.0, None)]


def test_a_crash_is_flagged_and_ordinary_swings_are_not(spark):
    prices = [212.0 + 3 * (d % 4) for d in range(27)] + [88.0]
    out = clean(spark, [("lumber", "LB", f"2023-02-{d:02d}", p, 7, "desk") for d, p in enumerate(prices, 1)])
    assert [r.price_date.day for r in out if r.is_anomaly] == [28]


def test_a_later_snapshot_never_replaces_an_earlier_line(spark):
    day = "2023-08-07"
    out = clean(spark, [("s2.csv", 2, day, "oats", "351", "9"), ("s1.csv", 12, day, "OATS", "349", "9"),
                        ("s1.csv", 9, day, "oats", "350", "9"), ("s1.csv", 2, day, "oats", "-", "9")], LANDED)
    assert [r.price for r in out] == [350.0]


def test_white_space_of_all_kinds_is_stripped(spark):
    df = spark.createDataFrame([("\tSoja\n",), (" Açaí ",), (" ",), (None,)], "commodity string")
    got = [r.commodity for r in cleaning.normalize_names(df).collect()]
    assert got == ["soja", "açaí", "", None]


def test_strip_matches_python_white_space(spark):
    spaces = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
    df = spark.createDataFrame([(spaces + "Café" + spaces,), ("a" + spaces + "b",)], "commodity string")
    assert [r.commodity for r in cleaning.normalize_names(df).collect()] == ["café", ("a" + spaces + "b").lower()]


def test_normalizing_twice_equals_once(spark):
    df = spark.createDataFrame([("\t SOJA\n",), (" Crème ",)], "commodity string")
    once = cleaning.normalize_names(df)
    assert once.collect() == cleaning.normalize_names(once).collect()


@pytest.mark.parametrize("text, expected", [
    ("2024-02-30", None), ("2024", None), ("15/01/2024", None), ("NaT", None), ("", None),
    ("2024-1-5", None), ("2024-01-15 23:00:00", dt.date(2024, 1, 15)), ("2024-01-15", dt.date(2024, 1, 15)),
])
def test_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "price_date string")
    assert cleaning.coerce_dates(df).first().price_date == expected


@pytest.mark.parametrize("text, expected", [
    ("abc", None), ("nan", None), ("inf", None), ("1d", None), ("1,5", None), ("NA", None),
    ("", None), ("-", None), ("1e3", 1000.0), ("-2.5", -2.5), ("12.345678", 12.3457),
    ("1e400", None), ("448.12345", 448.1234),
])
def test_numbers(spark, text, expected):
    df = spark.createDataFrame([(text, text)], "raw_price string, volume string")
    row = cleaning.coerce_numbers(df).first()
    assert row.price == (pytest.approx(expected) if expected is not None else None)


def test_volume_is_not_rounded(spark):
    df = spark.createDataFrame([("1", "123.0"), ("1", "-1"), ("1", "1.2e4"), ("1", "0.123456")],
                               "raw_price string, volume string")
    assert [r.volume for r in cleaning.coerce_numbers(df).collect()] == [123.0, -1.0, 12000.0, 0.123456]


def test_keep_first_ignores_partitioning(spark):
    rows = [("f2", 1, "2024-01-15", "soja", "11"), ("f1", 3, "2024-01-15", "soja", None),
            ("f1", 5, "2024-01-15", "soja", "10"), ("f3", 1, "2024-01-15", "soja", "12")]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, price_date string, "
                                     "commodity string, raw_price string")
    for parts in (1, 3, 7):
        shuffled = df.repartition(parts)
        out = cleaning.first_complete(cleaning.parse_quotes(shuffled)).collect()
        assert [(r.file_path, r.line_no, r.price) for r in out] == [("f1", 5, 10.0)]


def test_large_partitions_are_split_before_the_first_row_is_kept(spark):
    lines = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "concat('f', id % 4) file_path", "id line_no", "cast(date_add(date'2024-01-01', int(id % 300)) as string) price_date",
        "concat('soja ', id % 10000 div 300) commodity", "cast(id as string) raw_price")
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        out = cleaning.clean_quotes(lines)
        kept = {(r.commodity, r.price_date): r.line_no for r in out.collect()}
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    first = {}
    for r in sorted(lines.collect(), key=lambda r: (r.file_path, r.line_no)):
        first.setdefault((r.commodity, dt.date.fromisoformat(r.price_date)), r.line_no)
    assert kept == first
    assert "skewed" in plan


def test_single_negative_price_is_flagged(spark):
    out = clean(spark, [("soja", "ZS=F", "2024-01-15", -5.0, 1, "feed")])
    assert out[0].is_anomaly is True


def test_constant_series_never_flags_itself(spark):
    out = clean(spark, [("soja", "ZS=F", f"2024-01-{d:02d}", 12.35, 1, "feed") for d in range(1, 29)])
    assert not any(r.is_anomaly for r in out)


def test_quarantine_gives_the_first_reason(spark):
    rows = [("f", 2, "bad", "soja", "1"), ("f", 3, "2024-01-02", "soja", "x"),
            ("f", 4, "2024-01-02", None, "1"), ("f", 5, "2024-01-02", "soja", "1"),
            ("f", 6, "2024-01-02", " SOJA", "2"), ("f", 6, "2024-01-02", " SOJA", "2")]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, price_date string, "
                                     "commodity string, raw_price string")
    from agriquote.plans.etl import capture_row_ids, quarantine
    got = sorted((r.line_no, r.reason) for r in quarantine(capture_row_ids(df)).collect())
    assert got == [(2, "missing_date"), (3, "missing_price"), (4, "missing_commodity"),
                   (6, "duplicate"), (6, "duplicate")]


def test_price_revisions_report_spread(spark):
    rows = [("a", 2, "2024-01-02", "soja", "10"), ("b", 2, "2024-01-02", "soja", "11"),
            ("c", 2, "2024-01-02", "soja", "10"), ("a", 3, "2024-01-03", "soja", "10"),
            ("0", 2, "2024-01-02", "soja", "nan"), ("z", 2, "2024-01-02", "soja", "99x")]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, price_date string, "
                                     "commodity string, raw_price string")
    out = cleaning.price_revisions(cleaning.parse_quotes(df)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.kept_price, r.n_rows, r.n_prices, r.min_price, r.max_price, r.first_file, r.last_file) == \
        (10.0, 3, 2, 10.0, 11.0, "a", "c")


def test_region_is_overwritten(spark):
    df = spark.createDataFrame([("x",)], "region string")
    assert cleaning.assign_region(df).first().region == "Chicago / CBOT"
    assert cleaning.assign_region(df, "Elsewhere").first().region == "Elsewhere"


def test_empty_name_survives(spark):
    out = clean(spark, [("  ", "T", "2024-01-15", 1.0, 1, "feed")])
    assert [r.commodity for r in out] == [""]


def test_flag_is_never_null(spark):
    df = cleaning.clean_prices(spark.createDataFrame(
        [("a", "T", "2024-01-15", 1.0, 1, "f"), ("b", "T", "2024-01-15", 2.0, 1, "f")], UNIT_SCHEMA))
    assert df.where(F.col("is_anomaly").isNull()).count() == 0


def test_lines_are_spread_evenly_before_they_are_sorted(spark):
    raw = spark.createDataFrame([("f", 2, "2024-01-02", "soja", "T", "1", "1", "s", "2024-01-03")], RAW_LINES)
    assert "RebalancePartitions" in cleaning.clean_prices(raw)._jdf.queryExecution().optimizedPlan().toString()


def test_counted_lines_are_spread_evenly_before_they_are_sorted(spark):
    from agriquote.plans.etl import counted_firsts
    raw = spark.createDataFrame([("f", n, "2024-01-02", "soja", "T", "1", "1", "s", "2024-01-03") for n in (2, 3)], RAW_LINES)
    firsts = counted_firsts(cleaning.parse_quotes(raw))
    assert "RebalancePartitions" in firsts._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.line_no, r._complete) for r in firsts.collect()] == [(2, 2)]
