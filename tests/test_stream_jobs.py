"""Registered streaming jobs on data: several batches, compared with the batch jobs."""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyfold.operators.stats import latest_and_average
from skyfold.plans import statistics, streams
from tests import brute_force as bf
from tests.compare import assert_same_rows


def test_latest_reading_when_broker_time_goes_back(spark):
    noon = dt.datetime(2026, 3, 8, 12)
    rows = [("m", 0, 1, noon, 1.0), ("m", 0, 2, noon - dt.timedelta(hours=1), 2.0),
            ("n", 0, 9, noon, 3.0), ("n", 1, 2, noon, 4.0), ("n", 1, 1, noon, 5.0),
            ("o", 0, 2 ** 62, dt.datetime(1969, 12, 31), 6.0), ("o", 0, 0, dt.datetime(1970, 1, 2), 7.0)]
    frame = spark.createDataFrame(rows, "metric string, log_partition int, log_offset long, "
                                        "appended_at timestamp_ntz, reading double")
    found = latest_and_average(frame)
    assert {r["metric"]: r["latest_value"] for r in found.collect()} == {"m": 1.0, "n": 4.0, "o": 7.0}
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Only the last step, one row per metric and partition, compares structs.
    assert plan.index("SortAggregate") < plan.index("HashAggregate")


@pytest.mark.parametrize("job, metric", [(streams.temperature_walking_average, "temperature"),
                                         (streams.humidity_walking_average, "humidity")])
def test_final_message_of_a_metric(spark, odd, job, metric):
    (row,) = job(spark, odd).collect()
    expected = bf.latest_and_average(odd).set_index("metric").loc[metric]
    assert row["count"] == expected["count"] and row[metric] == expected["latest_value"]
    assert row["walking_average"] == pytest.approx(expected["walking_average"], rel=1e-12)
    assert json.loads(bytes(row["payload"])) == {metric: row[metric], "walking_average": row["walking_average"]}


def test_result_topic_holds_versions_of_several_batches(spark, odd):
    got = streams.write_result_topic(spark, odd).toPandas()
    assert len(got) == streams.REPLAY_SLICES and got["count"].is_unique
    running = bf.running_average(odd)
    running = running[running["metric"] == "temperature"].set_index("count")
    for row in got.itertuples():
        version = running.loc[row.count] if isinstance(row.count, int) else running.loc[got.loc[row.Index, "count"]]
        assert row.reading == version["reading"]
        assert row.walking_average == pytest.approx(version["walking_average"], rel=1e-12)
    assert got["count"].max() == running.index.max()


def test_collections_hold_the_final_documents(spark, odd):
    got = streams.weather_statistics_to_collections(spark, odd)
    specs = bf.specs(odd, True).set_index("metric")
    expected = bf.latest_and_average(odd)
    expected["collection"] = [specs.loc[m, "collection"] or "stats" for m in expected["metric"]]
    expected["result_topic"] = [specs.loc[m, "result_topic"] for m in expected["metric"]]
    assert_same_rows(got, expected[["metric", "collection", "result_topic", "latest_value", "walking_average", "count"]])


def test_running_and_station_statistics(spark, odd):
    assert_same_rows(streams.stream_running_stats(spark, odd), bf.latest_and_average(odd))
    assert_same_rows(streams.stream_station_latest(spark, odd), statistics.station_latest_and_average(spark, odd).toPandas())


def test_status_counts(spark, odd):
    expected = bf.decoded(odd).groupby(["metric", "status"]).size().rename("records").reset_index()
    assert_same_rows(streams.stream_status_counts(spark, odd), expected)


def test_event_time_jobs_drop_late_records_only(spark, odd):
    readings = bf.accepted(odd)
    times = readings[["created_at", "appended_at"]].min(axis=1)
    windows = streams.stream_event_time_windows(spark, odd).toPandas()
    whole = readings.groupby(["metric", times.dt.floor("10min")]).size()
    counts = windows.set_index(["metric", "window_start"])["readings"]
    assert counts.index.is_unique and (counts <= whole.reindex(counts.index)).all()
    # Records that are on time are all counted, but for the windows that are still open at the end.
    on_time = readings[(readings["appended_at"] - times < pd.Timedelta(minutes=30))
                       & (times < times.max() - pd.Timedelta(minutes=45))]
    assert len(on_time) <= counts.sum() < len(readings)
    sessions = streams.stream_station_sessions(spark, odd)
    assert sessions.where(F.col("session_end") <= F.col("session_start")).count() == 0
    assert len(on_time) * 0.95 <= sessions.agg(F.sum("readings")).first()[0] < len(readings)
