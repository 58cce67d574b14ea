"""Jobs about single stations against plain versions."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from skyfold.operators.level_shifts import best_segments
from skyfold.operators.nearest import with_nearest
from skyfold.operators.random_walk import filter_random_walk
from skyfold.plans import stations
from tests import brute_force as bf
from tests.compare import assert_same_rows

SCHEMA = "station string, log_partition int, log_offset long, appended_at timestamp_ntz, reading double"


def in_range(root):
    readings = bf.accepted(root).merge(bf.specs(root)[["metric", "low_value", "high_value"]], on="metric")
    return readings[(readings["reading"] >= readings["low_value"]) & (readings["reading"] <= readings["high_value"])]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_dew_points(spark, request, folder):
    root = request.getfixturevalue(folder)
    hours = {}
    for r in in_range(root).itertuples():
        if r.metric in ("temperature", "humidity") and isinstance(r.msg_key, str):
            hours.setdefault((r.msg_key, r.appended_at.floor("h")), {}).setdefault(r.metric, []).append(r.reading)
    rows = []
    for (station, hour), found in hours.items():
        if len(found) == 2:
            t, h = (sum(found[m]) / len(found[m]) for m in ("temperature", "humidity"))
            g = math.log(h / 100) + 17.62 * t / (243.12 + t) if h else None
            rows.append((station, hour, t, h, None if g is None else 243.12 * g / (17.62 - g)))
    expected = pd.DataFrame(rows, columns=["station", "hour_start", "mean_temperature", "mean_humidity", "dew_point"])
    got = stations.dew_point_by_station_hour(spark, root)
    assert_same_rows(got, expected)
    assert got.where("dew_point > mean_temperature + 1e-9").count() == 0


def merged_name(name):
    return name.strip(" \t\r\n").lower() or None if isinstance(name, str) else None


def test_monthly_climate(spark, odd):
    readings = in_range(odd).query("metric == 'temperature'").copy()
    readings["station"] = readings["msg_key"].map(merged_name)
    days = readings.groupby(["station", readings["appended_at"].dt.date])["reading"].agg(["mean", "max", "min"]).reset_index()
    days["month"] = [d.replace(day=1) for d in days["appended_at"]]
    days["frost"] = days["min"] < 0
    expected = days.groupby(["station", "month"]).agg(
        days=("mean", "size"), mean_temperature=("mean", "mean"), mean_high=("max", "mean"), mean_low=("min", "mean"),
        frost_days=("frost", "sum")).reset_index()
    assert_same_rows(stations.monthly_climate_report(spark, odd), expected)


def test_registry(spark, odd):
    found = {}
    records = bf.table(odd, "topic_records").drop_duplicates(["topic", "log_partition", "log_offset"])
    publishes = bf.table(odd, "mqtt_publishes").drop_duplicates("pub_id")
    metric_of = dict(zip(bf.specs(odd)["input_topic"], bf.specs(odd)["metric"]))
    for name, at, topic in [*zip(records["msg_key"], records["appended_at"], records["topic"]),
                            *[(n, t, None) for n, t in zip(publishes["client_id"], publishes["received_at"])]]:
        if merged_name(name):
            found.setdefault(merged_name(name), []).append((name, at, topic))
    expected = pd.DataFrame([
        (station, len({n for n, _, _ in seen}), sum(t is not None for _, _, t in seen), sum(t is None for _, _, t in seen),
         sorted({metric_of[t] for _, _, t in seen if t in metric_of}), min(a for _, a, _ in seen), max(a for _, a, _ in seen))
        for station, seen in found.items()],
        columns=["station", "spellings", "records", "publishes", "metrics", "first_seen", "last_seen"])
    assert_same_rows(stations.station_registry(spark, odd), expected)


def plain_nearest(rows, others, seconds):
    out = []
    for station, part, offset, at, reading in rows:
        near = [(abs(o[3] - at), o[3], o[1], o[2], o[4]) for o in others
                if o[0] == station and abs(o[3] - at) <= dt.timedelta(seconds=seconds)]
        best = min(near, default=None)
        out.append((part, offset, best and best[4], best and (best[1] - at).total_seconds()))
    return sorted(out)


def test_nearest_of_made_up_readings(spark):
    rng, noon = random.Random(2), dt.datetime(1970, 1, 1, 0, 5)

    def made_up(n):
        return [(rng.choice("ab"), k % 3, k, noon + dt.timedelta(seconds=rng.choice([10, 60, 600]) * rng.randint(0, 40)),
                 float(k)) for k in range(n)]
    rows, others = made_up(300), made_up(60)
    found = with_nearest(*[spark.createDataFrame(r, SCHEMA) for r in (rows, others)], ["station"], 600, "reading", "near")
    got = sorted(tuple(r) for r in found.select("log_partition", "log_offset", "near", "seconds_apart").collect())
    assert got == plain_nearest(rows, others, 600)


def test_nearest_humidity(spark, odd):
    readings = bf.accepted(odd)
    readings = readings[readings["msg_key"].notna()]
    sides = [[(r.msg_key, r.log_partition, r.log_offset, r.appended_at.to_pydatetime(), r.reading)
              for r in readings[readings["metric"] == m].itertuples()] for m in ("temperature", "humidity")]
    got = stations.nearest_humidity(spark, odd).select("log_partition", "log_offset", "humidity", "seconds_apart")
    expected = pd.DataFrame(plain_nearest(*sides, 600), columns=got.columns)
    assert_same_rows(got, expected)
    assert expected["humidity"].notna().any()


def plain_filter(rows, q=1.0, r=1.0):
    """One pass over (station, part, offset, time, reading) in arrival order."""
    known, out = {}, []
    for station, part, offset, at, reading in sorted(rows, key=lambda row: (row[3], row[1], row[2])):
        if station in known:
            before, mean, variance = known[station]
            variance += q * (at - before).total_seconds() / 3600
            gain = variance / (variance + r)
            mean, variance = mean + gain * (reading - mean), (1 - gain) * variance
        else:
            mean, variance = reading, r
        known[station] = at, mean, variance
        out.append((part, offset, station, at, reading, mean, variance))
    return pd.DataFrame(out, columns=["log_partition", "log_offset", "station", "appended_at", "reading", "estimate",
                                      "variance"])


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_smoothed_temperature(spark, request, folder):
    root = request.getfixturevalue(folder)
    readings = in_range(root)
    readings = readings[(readings["metric"] == "temperature") & readings["msg_key"].notna()]
    rows = [(r.msg_key, r.log_partition, r.log_offset, r.appended_at, r.reading) for r in readings.itertuples()]
    assert_same_rows(stations.smoothed_temperature(spark, root), plain_filter(rows))


def test_filter_with_other_variances_and_long_gaps(spark):
    rng, noon = random.Random(6), dt.datetime(2026, 3, 8, 12)
    rows = [(rng.choice("ab"), k % 2, k, noon + dt.timedelta(seconds=rng.choice([0, 1, 900, 90000]) * rng.randint(0, 30)),
             rng.gauss(10, 5)) for k in range(400)]
    got = filter_random_walk(spark.createDataFrame(rows, SCHEMA), "station", 0.01, 4.0)
    expected = plain_filter(rows, 0.01, 4.0)
    assert_same_rows(got.select(*expected.columns), expected)


def full_search(levels):
    """The best of all ways to cut a short series."""
    n = len(levels)
    noise = sum((a - b) ** 2 for a, b in zip(levels, levels[1:])) / (n - 1) / 2
    best = None
    for cuts in range(2 ** (n - 1)):
        starts = [k + 1 for k in range(n - 1) if cuts >> k & 1]
        parts = [levels[a:b] for a, b in zip([0, *starts], [*starts, n])]
        error = sum(((np.array(p) - np.mean(p)) ** 2).sum() for p in parts)
        cost = (round(error + 3 * math.log(n) * noise * len(starts), 9), len(starts), starts)
        best = min(best or cost, cost)
    return best[2]


def test_shifts_equal_a_full_search():
    rng = np.random.default_rng(8)
    for n in [2, 3, 5, *[11] * 25]:
        jumps = np.cumsum(rng.choice([0, 0, 0, 6, -9], n))
        levels = (rng.normal(0, 1, n) + jumps).tolist()
        assert best_segments(np.array(levels)) == full_search(levels), levels
    assert best_segments(np.full(9, 2.5)) == [] and best_segments(np.array([1.0])) == []


def test_planted_shifts_are_found():
    rng = np.random.default_rng(9)
    levels = rng.normal(0, 0.5, 2000) + np.repeat([0, 5, -3, 4], 500)
    assert best_segments(levels) == [500, 1000, 1500]


def test_station_level_shifts(spark, sf001):
    readings = in_range(sf001)
    readings = readings[readings["msg_key"].notna()]
    means = readings.groupby(["metric", "msg_key", readings["appended_at"].dt.date])["reading"].mean()
    levels = means - means.groupby(level=[0, 2]).transform("median")
    rows = []
    for (metric, station), series in levels.groupby(level=[0, 1]):
        starts, values = best_segments(series.to_numpy()), series.to_numpy()
        parts = [p.mean() for p in np.split(values, starts)]
        rows += [(metric, station, series.index[s][2], b - a) for s, a, b in zip(starts, parts, parts[1:])]
    expected = pd.DataFrame(rows, columns=["metric", "station", "shift_day", "shift"])
    assert len(expected)
    assert_same_rows(stations.station_level_shifts(spark, sf001), expected)
