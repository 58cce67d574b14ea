import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyfold.plans import state, statistics
from tests import brute_force as bf
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_and_average(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(statistics.latest_and_average(spark, root), bf.latest_and_average(root))


def test_minimum_slice_on_smallest_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_same_rows(statistics.latest_and_average(spark, root), bf.latest_and_average(root))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_running_average(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = statistics.running_average(spark, root)
    assert_same_rows(got, bf.running_average(root))


def test_running_average_laws(spark, odd):
    got = statistics.running_average(spark, odd).toPandas()
    for metric, g in got.groupby("metric"):
        assert sorted(g["count"]) == list(range(1, len(g) + 1))
    last = got.loc[got.groupby("metric")["count"].idxmax()][["metric", "count", "sum", "reading"]]
    final = bf.latest_and_average(odd).merge(last, on="metric")
    assert (final["count_x"] == final["count_y"]).all()
    assert (final["latest_value"] == final["reading"]).all()


def _bucketed(running: pd.DataFrame, freq: str) -> pd.DataFrame:
    r = running.sort_values(["metric", "appended_at", "log_partition", "log_offset"]).copy()
    r["bucket"] = r["appended_at"].dt.floor(freq)
    last = r.groupby(["metric", "bucket"]).tail(1)
    return last.rename(columns={"reading": "latest_value"})


def test_coalesced_history(spark, odd):
    exp = _bucketed(bf.running_average(odd), "s")
    exp = exp[["metric", "bucket", "count", "sum", "latest_value", "walking_average"]].rename(
        columns={"bucket": "bucket_start"})
    assert_same_rows(statistics.coalesced_history(spark, odd), exp)


def test_daily_cumulative_snapshot(spark, odd):
    exp = _bucketed(bf.running_average(odd), "D")
    exp["day"] = exp["bucket"].dt.date
    exp = exp[["metric", "day", "count", "sum", "latest_value", "walking_average"]]
    assert_same_rows(statistics.daily_cumulative_snapshot(spark, odd), exp)


def test_station_latest_and_average(spark, odd):
    acc = bf.accepted(odd, True)
    rows = []
    for (metric, station), g in acc.groupby(["metric", "msg_key"], dropna=False):
        rows.append((metric, None if pd.isna(station) else station, len(g), g["reading"].sum(),
                     g["reading"].iloc[-1], g["reading"].sum() / len(g)))
    exp = pd.DataFrame(rows, columns=["metric", "station", "count", "sum", "latest_value", "walking_average"])
    got = statistics.station_latest_and_average(spark, odd)
    assert_same_rows(got, exp)
    totals = got.groupBy("metric").agg(F.sum("count").alias("c")).toPandas().set_index("metric")["c"]
    for r in bf.latest_and_average(odd).itertuples():
        assert totals[r.metric] == r.count


def test_replay_from_timestamp(spark, odd):
    start = pd.Timestamp("2026-03-15")
    acc = bf.accepted(odd, True)
    acc = acc[acc["appended_at"] >= start]
    exp = acc.groupby("metric").agg(count=("reading", "size"), sum=("reading", "sum"),
                                     latest_value=("reading", "last")).reset_index()
    exp["walking_average"] = exp["sum"] / exp["count"]
    assert_same_rows(statistics.replay_from_timestamp(spark, odd), exp)


def test_encode_results_round_trip(spark, odd):
    got = statistics.encode_results(spark, odd).toPandas()
    specs = bf.specs(odd, True).set_index("metric")
    assert len(got) == len(bf.running_average(odd))
    for r in got.itertuples():
        doc = json.loads(bytes(r.payload).decode("utf-8"))
        field = specs.loc[r.metric, "field_name"]
        assert set(doc) == {field, "walking_average"}
        assert doc[field] == r.reading and doc["walking_average"] == r.walking_average
        assert r.topic == specs.loc[r.metric, "result_topic"] and r.key == "count_and_sum"


@pytest.mark.parametrize("cutoff", ["2026-03-16 00:00:00", "2026-03-01 00:00:00", "2027-01-01 00:00:00"])
def test_incremental_merge_equals_full_run(spark, odd, tmp_dir, cutoff):
    got = state.incremental_stats_merge(spark, odd, cutoff=cutoff, path=tmp_dir + "/acc")
    assert_same_rows(got, bf.latest_and_average(odd))


def test_upsert_latest_stats(spark, odd, tmp_dir):
    got = state.upsert_latest_stats(spark, odd, slices=4, path=tmp_dir + "/cur")
    exp = bf.latest_and_average(odd)
    acc = bf.accepted(odd, True)
    exp = exp.merge(acc.groupby("metric")["appended_at"].max().rename("updated_through").reset_index())
    assert_same_rows(got, exp)
