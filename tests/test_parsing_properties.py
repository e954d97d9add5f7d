"""Property checks of the text parsers against plain-Python versions, on
generated batches of awkward strings (one Spark job per batch)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from agriquote.functions.text import normalize_name, parse_iso_date, parse_plain_number

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")

number_like = st.one_of(
    st.text(alphabet="0123456789.eE+-, d", max_size=8),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.sampled_from(["nan", "inf", "-inf", "1,5", "1d", "NA", "", "-", "1e3", "1e400", "  1", "0x10"]),
)
date_like = st.one_of(
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: d.isoformat()),
    st.text(alphabet="0123456789-/: T", max_size=19),
    st.sampled_from(["2024-02-30", "2024", "15/01/2024", "NaT", "2024-01-15 00:00:00", "2024-1-5"]),
)
name_like = st.text(alphabet=st.sampled_from(list("abcÇçÉé_ ") + ["\t", "\n", "\xa0", "　", "\x1f"]),
                    max_size=10)


def expected_number(s: str):
    if not NUMBER.fullmatch(s):
        return None
    v = float(s)
    return None if v in (float("inf"), float("-inf")) else v


def expected_date(s: str):
    head = s[:10]
    if not re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(number_like, min_size=1, max_size=60))
def test_plain_numbers(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_plain_number("t")).collect()]
    assert got == [expected_number(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(date_like, min_size=1, max_size=60))
def test_iso_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_date("t")).collect()]
    assert got == [expected_date(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(name_like, min_size=1, max_size=60))
def test_names(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalize_name("t")).collect()]
    assert got == [t.strip().lower() for t in texts]
    twice = [r[0] for r in df.select(normalize_name(normalize_name("t"))).collect()]
    assert twice == got
