"""The split into price regimes stays exact in long series and at any price."""

from __future__ import annotations

import pytest

from agriquote.operators.distribution import price_regimes


def best_split(counts: dict[int, int]) -> tuple[int, int]:
    """Threshold in cents and size of the low group, by whole-number arithmetic over all splits."""
    rows, total = sum(counts.values()), sum(c * n for c, n in counts.items())
    low = low_sum = 0
    best = (0, 1, 0, 0)
    for price in sorted(counts)[:-1]:
        low, low_sum = low + counts[price], low_sum + price * counts[price]
        square, weight = (low_sum * rows - low * total) ** 2, low * (rows - low)
        if square * best[1] > best[0] * weight:
            best = (square, weight, price, low)
    return best[2:]


@pytest.mark.parametrize("rows, cents", [
    (8_000_000, "100 + pmod(xxhash64(id), 20000) * 50 - if(id % 7 = 0, 50, 0)"),
    (100_000, "if(id % 3 = 0, 9999999999 - id, -9999999999 + id)"),
    (1_000, "id % 2 * 50 + id % 5"),
])
def test_exact_split(spark, rows, cents):
    panel = spark.range(rows).selectExpr("'oats' as commodity", f"cast(({cents}) / 100.00 as decimal(10,2)) as price")
    counts = {int(r.price * 100): r["count"] for r in panel.groupBy("price").count().collect()}
    found = price_regimes(panel).first()
    assert (int(found.threshold * 100), found.low_count) == best_split(counts)
    assert found.low_count + found.high_count == rows


def test_equal_splits_go_to_the_smallest_threshold(spark):
    panel = spark.createDataFrame([("a", p) for p in (1, 2, 3)] + [("b", 4), ("c", None)], "commodity string, price int") \
        .selectExpr("commodity", "cast(price as decimal(10,2)) as price")
    assert {(r.commodity, int(r.threshold), r.high_mean, r.high_count) for r in price_regimes(panel).collect()} == \
        {("a", 1, 2.5, 2), ("b", 4, None, 0)}
