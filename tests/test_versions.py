"""The history of each quote's price over its snapshots."""

from __future__ import annotations

import datetime as dt
import random

from agriquote.operators import cleaning, versions

DAY = dt.date(2024, 5, 2)


def lines(spark, rows):
    """(collection day of June, line, price text, ticker) as landed lines of one quote."""
    return cleaning.parse_quotes(spark.createDataFrame(
        [(f"snap-{day:02d}", line, "2024-05-02", "Oats", ticker, price, f"2024-06-{day:02d}") for day, line, price, ticker in rows],
        "file_path string, line_no long, price_date string, commodity string, ticker string, raw_price string, collected_on string"))


def history(df):
    return sorted((r.ticker or "", r.version, r.price, r.valid_from.day, r.valid_to and r.valid_to.day) for r in df.collect())


def test_a_return_to_an_old_price_is_a_new_version(spark):
    seen = lines(spark, [(3, 2, "10", None), (4, 2, "10", None), (6, 2, "11", None), (9, 2, "10", None), (9, 5, "12", None)])
    assert history(versions.price_versions(versions.collected_prices(seen))) == [
        ("", 1, 10.0, 3, 6), ("", 2, 11.0, 6, 9), ("", 3, 10.0, 9, None)]


def test_lines_without_price_or_collection_day_do_not_count(spark):
    seen = lines(spark, [(3, 2, "nan", "A"), (3, 3, "7", "A"), (4, 2, "8", None)])
    undated = seen.withColumn("collected_on", cleaning.F.lit("soon")).withColumn("price", cleaning.F.lit(1.0))
    assert history(versions.price_versions(versions.collected_prices(seen.unionByName(undated)))) == [
        ("", 1, 8.0, 4, None), ("A", 1, 7.0, 3, None)]


def test_adding_snapshots_equals_starting_over(spark):
    rng = random.Random(5)
    rows = [(day, 2, str(rng.choice([10, 11])), ticker) for day in range(1, 29) for ticker in (None, "A", "B") if rng.random() < 0.7]
    whole = versions.price_versions(versions.collected_prices(lines(spark, rows)))
    built = None
    # The last snapshot arrives twice.
    for first, last in ((1, 9), (10, 10), (11, 28), (28, 28)):
        part = lines(spark, [r for r in rows if first <= r[0] <= last])
        built = versions.price_versions(versions.collected_prices(part), built)
    assert history(built) == history(whole)
    assert built.schema["version"].dataType == whole.schema["version"].dataType


def test_one_version_at_most_is_valid_on_any_day(spark):
    rng = random.Random(6)
    rows = [(day, 2, str(rng.randint(1, 3)), None) for day in range(1, 29, 2)]
    prices = {day: float(price) for day, _, price, _ in rows}
    table = versions.price_versions(versions.collected_prices(lines(spark, rows))).persist()
    for day in (1, 2, 15, 28):
        known = versions.prices_known_on(table, dt.date(2024, 6, day)).collect()
        assert [r.price for r in known] == [prices[max(d for d in prices if d <= day)]]
    assert versions.prices_known_on(table, "2024-05-31").isEmpty()
