"""Plan checks: built-in expressions only, pruned scans, broadcast of
bounded dimensions, and no window spanning a whole series of raw rows."""

from __future__ import annotations

import re

import pytest

from agriquote.plans import quotes, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PANEL_JOBS = ["run_monthly_change", "run_anomaly_report", "run_describe_prices", "run_moving_average",
              "run_iqr_outliers", "run_price_histogram", "run_box_summary", "run_price_series",
              "run_top_traded_last_year", "run_nth_latest_price"]
RAW_JOBS = ["run_dedup_keep_first", "run_flag_anomalies", "run_conform_fact", "run_new_facts"]


@pytest.mark.parametrize("job", PANEL_JOBS + RAW_JOBS)
def test_no_python_in_the_plan(spark, sf0001, job):
    mod = reports if hasattr(reports, job) else quotes
    plan = plan_of(getattr(mod, job)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(reports.run_monthly_change(spark, sf0001))
    facts_schema = re.findall(r"price_facts\.parquet.*?ReadSchema: (struct<[^>]*>)", plan)
    assert facts_schema and all("source" not in s and "region_id" not in s for s in facts_schema)


def test_dimension_is_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in plan_of(reports.run_anomaly_report(spark, sf0001))


def test_trailing_year_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(reports.run_top_traded_last_year(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(price_date", plan)


def test_moving_average_windows_are_partitioned(spark, sf0001):
    plan = plan_of(reports.run_moving_average(spark, sf0001))
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "a window without partition keys"
    assert "_block" in plan
