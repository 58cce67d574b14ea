"""Physical plans of the core jobs: pushed filters, pruned columns, partial aggregation, no single-task steps."""

import re

import pytest

from skyfold.plans import analytics, decoding, quality, statistics


def _plan(df) -> str:
    df.collect()  # so the adaptive plan is final
    return df._jdf.queryExecution().executedPlan().toString()


def test_fold_is_partial_and_pushed_down(spark, sf001):
    df = statistics.latest_and_average(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan and "partial_max_by" in plan
    assert re.search(r"PushedFilters: \[In\(topic, \[humidity,pressure,temperature\]\)\]", plan)
    # Only the last step, over one row per metric and partition, compares whole arrival keys.
    assert plan.count("SortAggregate") <= 2 and "HashAggregate(keys=[metric" in plan
    for udf in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert udf not in plan


@pytest.mark.parametrize("job", [statistics.running_average, analytics.stuck_sensor_runs,
                                 analytics.station_sessions, analytics.trailing_moving_average,
                                 quality.offset_gap_report, analytics.exact_daily_median],
                         ids=lambda j: j.__name__)
def test_no_single_partition_steps(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "SinglePartition" not in plan


def test_reports_without_decoding_do_not_read_payloads(spark, sf001):
    for job in (quality.late_arrival_report, quality.duplicate_delivery_report, quality.ingest_rate_per_second):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        scanned = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
        assert scanned and all("payload" not in cols for cols in scanned)


def test_decoding_jobs_parse_once(spark, sf001):
    for job in (decoding.decode_readings, decoding.daily_metric_summary, statistics.latest_and_average):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1
