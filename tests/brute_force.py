"""Brute-force pandas statements of the jobs, one record at a time, for the tests.

Tables are read with DuckDB into pandas and decoded with the plain-Python
decoder, so nothing here shares code with the Spark jobs.
"""

from __future__ import annotations

import functools

import duckdb
import pandas as pd

from tests.brute_decode import brute_decode

ACCEPTED = ("ok", "defaulted")
REJECTED = ("malformed", "unknown_field", "null_value", "non_finite", "bad_type")
ORDER = ["appended_at", "log_partition", "log_offset"]


@functools.lru_cache(maxsize=None)
def table(root: str, name: str) -> pd.DataFrame:
    return duckdb.sql(f"SELECT * FROM read_parquet('{root}/{name}.parquet')").df()


def specs(root: str, computed_only: bool = False) -> pd.DataFrame:
    s = table(root, "metric_specs")
    return s[s["result_topic"].notna()] if computed_only else s


@functools.lru_cache(maxsize=None)
def _decoded_all(root: str) -> pd.DataFrame:
    s = specs(root)
    tr = table(root, "topic_records")
    tr = tr[tr["topic"].isin(list(s["input_topic"]))]
    tr = tr.drop_duplicates(["topic", "log_partition", "log_offset"]).copy()
    by_topic = dict(zip(s["input_topic"], zip(s["metric"], s["field_name"])))
    metrics, statuses, readings = [], [], []
    for topic, payload in zip(tr["topic"], tr["payload"]):
        metric, field = by_topic[topic]
        st, val = brute_decode(None if payload is None or payload is pd.NA else bytes(payload), field)
        metrics.append(metric)
        statuses.append(st)
        readings.append(val)
    tr["metric"] = metrics
    tr["status"] = statuses
    tr["reading"] = pd.array(readings, dtype="Float64").astype("float64")
    return tr


def decoded(root: str, computed_only: bool = False) -> pd.DataFrame:
    d = _decoded_all(root)
    if computed_only:
        d = d[d["metric"].isin(list(specs(root, True)["metric"]))]
    return d.copy()


def accepted(root: str, computed_only: bool = False) -> pd.DataFrame:
    d = decoded(root, computed_only)
    return d[d["status"].isin(ACCEPTED)].sort_values(ORDER).copy()


def latest_and_average(root: str) -> pd.DataFrame:
    rows = []
    for metric, g in accepted(root, True).groupby("metric"):
        total = 0.0
        for x in g["reading"]:
            total += x
        rows.append((metric, len(g), total, g["reading"].iloc[-1], total / len(g)))
    return pd.DataFrame(rows, columns=["metric", "count", "sum", "latest_value", "walking_average"])


def running_average(root: str) -> pd.DataFrame:
    parts = []
    for metric, g in accepted(root, True).groupby("metric"):
        g = g.copy()
        g["count"] = range(1, len(g) + 1)
        g["sum"] = g["reading"].cumsum()
        g["walking_average"] = g["sum"] / g["count"]
        parts.append(g)
    out = pd.concat(parts)
    return out[["metric", "log_partition", "log_offset", "appended_at", "reading", "count", "sum",
                "walking_average"]]
