"""The two rounding modes used by the reports.

* ``half_even``: round a double half to even at ``n`` decimals on the scaled
  value, as NumPy and pandas do.
* ``half_up_decimal``: round an exact decimal half away from zero, as SQL
  ``ROUND`` on a numeric does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(c: Column, n: int) -> Column:
    """Values from 2^53 on are whole numbers already and stay as they are."""
    scale = float(10 ** n)
    return F.when(F.abs(c) < float(1 << 53), F.rint(c * F.lit(scale)) / F.lit(scale)).otherwise(c)


def half_up_decimal(c: Column, n: int, precision: int) -> Column:
    return F.round(c, n).cast(f"decimal({precision},{n})")


def exact_mean(price: Column) -> Column:
    """sum / count of a decimal column as an exact decimal (null if none)."""
    return F.sum(price) / F.count(price)


def cents(price: Column) -> Column:
    """A 2-decimal price as an exact count of cents (bigint)."""
    return (price * F.lit(100)).cast("bigint")


def mean_from_cents(sum_cents: Column, n: Column) -> Column:
    """Unrounded mean price as the correctly rounded double of sum/n."""
    return sum_cents.cast("double") / (n.cast("double") * F.lit(100.0))
