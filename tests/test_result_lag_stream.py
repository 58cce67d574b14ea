"""Results matched with their last records as streams, against a plain join."""

import datetime as dt
import os

import pandas as pd
import pytest

from skyfold.plans import streams
from skyfold.streaming.runner import query_settings
from tests import brute_force as bf
from tests.compare import assert_same_rows

KEY = ["topic", "log_partition", "log_offset"]
NAMED = ["input_topic", "input_partition", "input_offset"]


def plain_lags(root):
    specs = bf.specs(root, True)
    results = bf.table(root, "result_records").drop_duplicates(KEY).merge(
        specs[["metric", "result_topic", "input_topic"]].rename(columns={"input_topic": "own"}),
        left_on="topic", right_on="result_topic")
    entries = bf.table(root, "result_inputs").drop_duplicates(KEY).dropna(subset=NAMED[1:])
    records = bf.table(root, "topic_records").drop_duplicates(KEY)[[*KEY, "appended_at"]]
    out = results.merge(entries, on=KEY)
    out = out[out["own"] == out["input_topic"]].rename(columns={"appended_at": "result_at"})
    records.columns = [*NAMED, "record_at"]
    out = out.merge(records.astype({"input_partition": "float64", "input_offset": "float64"}), on=NAMED, how="left") \
        if out["input_offset"].dtype == "float64" else out.merge(records, on=NAMED, how="left")
    out.loc[(out["result_at"] - out["record_at"]).abs() > pd.Timedelta(days=7), "record_at"] = pd.NaT
    out["lag_seconds"] = (out["result_at"] - out["record_at"]) / pd.Timedelta(seconds=1)
    return out[[*KEY, "metric", "result_at", "record_at", "lag_seconds"]]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_same_as_a_plain_join(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(streams.stream_result_lag(spark, root), plain_lags(root))


def test_little_state_takes_few_stores(spark, odd):
    with query_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        files = streams.stream_result_lag(spark, odd).inputFiles()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    base = next(f for f in files if "/named/" in f).removeprefix("file://").split("/named/")[0]
    for query in ("named", "answers"):
        state = f"{base}/_checkpoints/{query}/state"
        for operator in os.listdir(state):
            partitions = [p for p in os.listdir(f"{state}/{operator}") if p.isdigit()]
            assert 0 < len(partitions) <= spark.sparkContext.defaultParallelism
            # A join has one store in each partition, not one for each of its tables.
            assert not [x for p in partitions for x in os.listdir(f"{state}/{operator}/{p}") if "keyToNumValues" in x]
