"""Lenient parsing of raw quote text into typed columns.

All functions return Column expressions, so parsing stays inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a landed CSV cell may hold for a missing value: the default
# missing-value tokens of the pandas CSV reader that produced the
# original snapshots. A cell equal to one of them reads as null.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN",
                  "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                  "NULL", "NaN", "None", "n/a", "nan", "null"]

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. Anything else ('nan', 'inf', '1,5', '1d') is not one.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

# The usual plain number: no exponent, and too few digits to become infinite.
SHORT_NUMBER = r"^[+-]?[0-9]{1,300}+(?:\.[0-9]*+)?\z"

# A zero-padded ISO date at the start of the text.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Outer Unicode white space (spaces, tabs, newlines, no-break spaces).
OUTER_SPACE = r"(?U)^\s+|\s+$"

# White space as Python's str.strip() removes it: tab to carriage return,
# the four information separators, space, next line, no-break space, ogham
# space mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_SPACES = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                  + "".join(chr(c) for c in range(0x2000, 0x200B))
                  + "\u2028\u2029\u202f\u205f\u3000")

BOM = "\ufeff"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing_tokens(c: str | Column) -> Column:
    """Null for a missing-value token, the text itself otherwise."""
    c = col_of(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_bom(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), "^" + BOM, "")


def normalize_name(c: str | Column) -> Column:
    """Strip outer Unicode white space, then lower-case; accents are kept.

    An all-space name becomes the empty string, null stays null. Trimming a set of
    characters is slow, so only names that begin or end with one are trimmed.
    """
    c, spaces = col_of(c), F.lit(UNICODE_SPACES)
    outer = spaces.contains(F.substring(c, 1, 1)) | spaces.contains(F.substring(c, -1, 1))
    return F.lower(F.when(outer, F.btrim(c, spaces)).otherwise(c))


def parse_iso_date(c: str | Column) -> Column:
    """The first ten characters as a real ``yyyy-MM-dd`` date, else null."""
    c = col_of(c).cast("string")
    head = F.substring(c, 1, 10)
    return F.when(c.rlike(ISO_DATE_PREFIX), head.try_cast("date"))


def parse_plain_number(c: str | Column) -> Column:
    """A double for plain decimal text, else null; infinities become null.

    Numeric input (as unit tests pass) is accepted as it is, except NaN and
    infinities; ``abs(value) < inf`` is false for both and null for null.
    """
    c = col_of(c).cast("string")
    value = F.when(c.rlike(PLAIN_NUMBER), c.cast("double"))
    return (F.when(c.rlike(SHORT_NUMBER), c.cast("double"))
             .when(F.abs(value) < F.lit(float("inf")), value))
