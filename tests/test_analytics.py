"""Analytics jobs against brute-force pandas over the odd tables (nulls, copies, repeated keys)."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from skyfold.plans import analytics
from skyfold.sources.tables import TOPIC_RECORDS_SCHEMA
from tests import brute_force as bf
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def acc(odd):
    return bf.accepted(odd)


def test_exact_daily_median(spark, odd, acc):
    a = acc.assign(day=acc["appended_at"].dt.date)
    exp = a.groupby(["metric", "day"])["reading"].agg(readings="size", median="median").reset_index()
    assert_same_rows(analytics.exact_daily_median(spark, odd), exp)


def test_reading_histogram(spark, odd, acc):
    exp = acc.assign(bucket_low=np.floor(acc["reading"]).astype("int64")).groupby(
        ["metric", "bucket_low"]).size().rename("readings").reset_index()
    assert_same_rows(analytics.reading_histogram(spark, odd), exp)


def test_zscore_anomalies(spark, odd, acc):
    parts = []
    for metric, g in acc.groupby("metric"):
        mean, std = g["reading"].mean(), g["reading"].std(ddof=0)
        if std > 0:
            z = (g["reading"] - mean) / std
            parts.append(g.assign(zscore=z)[z.abs() > 4])
    exp = pd.concat(parts)[["metric", "log_partition", "log_offset", "msg_key", "reading", "zscore"]].rename(
        columns={"msg_key": "station"})
    assert_same_rows(analytics.zscore_anomalies(spark, odd), exp, rel=1e-6)


def test_out_of_range(spark, odd, acc):
    s = bf.specs(odd).set_index("metric")
    a = acc.join(s[["low_value", "high_value"]], on="metric")
    side = pd.Series(np.where(a["reading"] < a["low_value"], "low",
                              np.where(a["reading"] > a["high_value"], "high", "")), index=a.index)
    cols = ["metric", "topic", "log_partition", "log_offset", "msg_key", "reading", "side"]
    exp = a.assign(side=side)[side != ""][cols].rename(columns={"msg_key": "station"})
    assert_same_rows(analytics.out_of_range_readings(spark, odd), exp)


def _station_groups(acc):
    a = acc[acc["msg_key"].notna()]
    return a.sort_values(bf.ORDER).groupby(["metric", "msg_key"])


def test_stuck_sensor_runs(spark, odd, acc):
    rows = []
    for (metric, station), g in _station_groups(acc):
        vals, offs, ats = list(g["reading"]), list(g["log_offset"]), list(g["appended_at"])
        i = 0
        while i < len(vals):
            j = i
            while j + 1 < len(vals) and vals[j + 1] == vals[i]:
                j += 1
            if j - i + 1 >= 20:
                rows.append((metric, station, ats[i], vals[i], j - i + 1, offs[i], offs[j]))
            i = j + 1
    exp = pd.DataFrame(rows, columns=["metric", "station", "run_start", "value", "run_length", "first_offset",
                                      "last_offset"])
    got = analytics.stuck_sensor_runs(spark, odd)
    assert_same_rows(got, exp.astype({"run_length": "int64"}) if len(exp) else got.toPandas().iloc[0:0])


def test_rate_of_change_spikes(spark, odd, acc):
    parts = []
    for _, g in _station_groups(acc):
        g = g.assign(previous=g["reading"].shift(1))
        g["delta"] = g["reading"] - g["previous"]
        parts.append(g[g["delta"].abs() > 10])
    exp = pd.concat(parts)[["metric", "msg_key", "log_partition", "log_offset", "reading", "previous", "delta"]]
    assert_same_rows(analytics.rate_of_change_spikes(spark, odd), exp.rename(columns={"msg_key": "station"}))


def test_station_sessions(spark, odd, acc):
    rows = []
    for (metric, station), g in _station_groups(acc):
        t = list(g["appended_at"])
        r = list(g["reading"])
        start = 0
        for i in range(1, len(t) + 1):
            if i == len(t) or (t[i] - t[i - 1]).total_seconds() > 900:
                rows.append((metric, station, t[start], t[i - 1], i - start, float(np.mean(r[start:i]))))
                start = i
    exp = pd.DataFrame(rows, columns=["metric", "station", "session_start", "session_end", "readings",
                                      "mean_reading"])
    assert_same_rows(analytics.station_sessions(spark, odd), exp)


def test_sessions_at_the_edge_of_the_gap(spark, odd, tmp_path):
    """Made-up readings exactly 15 minutes apart stay together; a microsecond more parts them."""
    start, gap, micro = pd.Timestamp("2026-03-01 00:14:59.999999"), pd.Timedelta("15min"), pd.Timedelta("1us")
    times = [start, start + gap, start + 2 * gap, start + 3 * gap + micro, start + 3 * gap + 2 * micro]
    rows = [("st-1", t, i) for i, t in enumerate(times)] + [("st-2", times[0], 8), (None, times[0], 9), ("st-2", None, 10)]
    schema = spark.read.parquet(f"{odd}/topic_records.parquet").schema
    records = spark.createDataFrame(
        [(i, "temperature", 0, i, station, bytearray(b'{"temperature": %d}' % i), None if t is None else t.to_pydatetime(),
          None if t is None else t.to_pydatetime()) for station, t, i in rows],
        "record_id long, topic string, log_partition int, log_offset long, msg_key string, payload binary, "
        "created_at timestamp_ntz, appended_at timestamp_ntz")
    assert records.columns == schema.names
    # Every record landed twice.
    records.union(records).write.parquet(f"{tmp_path}/topic_records.parquet")
    spark.read.parquet(f"{odd}/metric_specs.parquet").write.parquet(f"{tmp_path}/metric_specs.parquet")
    sessions = analytics.station_sessions(spark, str(tmp_path))
    # One shuffle adds up slices, one brings a station's slices together.
    assert sessions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert_same_rows(sessions, pd.DataFrame(
        [("temperature", "st-1", times[0], times[2], 3, 1.0), ("temperature", "st-1", times[3], times[4], 2, 3.5),
         ("temperature", "st-2", times[0], times[0], 1, 8.0)], columns=sessions.columns))


def test_station_linear_trend(spark, odd, acc):
    rows = []
    origin = pd.Timestamp("2026-03-01")
    for (metric, station), g in _station_groups(acc):
        t = ((g["appended_at"] - origin).dt.total_seconds() / 86400).to_numpy()
        if len(g) >= 2 and t.min() < t.max():
            slope, intercept = np.polyfit(t, g["reading"].to_numpy(), 1)
            rows.append((metric, station, len(g), slope, intercept))
    exp = pd.DataFrame(rows, columns=["metric", "station", "readings", "slope", "intercept"])
    assert_same_rows(analytics.station_linear_trend(spark, odd), exp, rel=1e-6, abs_tol=1e-6)


@pytest.fixture(scope="module")
def pairs_ref(acc):
    a = acc[acc["msg_key"].notna() & acc["metric"].isin(["temperature", "humidity"])]
    a = a.assign(minute=a["appended_at"].dt.floor("min"))
    g = a.groupby(["msg_key", "minute", "metric"])["reading"].agg(["mean", "size"]).unstack("metric")
    g = g.dropna()
    out = pd.DataFrame({"station": g.index.get_level_values(0), "minute": g.index.get_level_values(1),
                        "mean_temperature": g[("mean", "temperature")].to_numpy(),
                        "mean_humidity": g[("mean", "humidity")].to_numpy(),
                        "pairs_basis": np.minimum(g[("size", "temperature")], g[("size", "humidity")]).astype(
                            "int64").to_numpy()})
    return out


def test_temperature_humidity_pairs(spark, odd, pairs_ref):
    assert_same_rows(analytics.temperature_humidity_pairs(spark, odd), pairs_ref)


def test_correlation_and_regression(spark, odd, pairs_ref):
    rows = []
    for station, g in pairs_ref.groupby("station"):
        if len(g) >= 3 and g["mean_temperature"].nunique() > 1 and g["mean_humidity"].nunique() > 1:
            rows.append((station, len(g), np.corrcoef(g["mean_temperature"], g["mean_humidity"])[0, 1]))
    exp = pd.DataFrame(rows, columns=["station", "minutes", "correlation"])
    assert_same_rows(analytics.temperature_humidity_correlation(spark, odd), exp, rel=1e-6, abs_tol=1e-9)
    x, y = pairs_ref["mean_temperature"].to_numpy(), pairs_ref["mean_humidity"].to_numpy()
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - ((y - (intercept + slope * x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = analytics.humidity_on_temperature_regression(spark, odd).first()
    assert got.pairs == len(pairs_ref)
    assert math.isclose(got.slope, slope, rel_tol=1e-6) and math.isclose(got.intercept, intercept, rel_tol=1e-6)
    assert math.isclose(got.r2, r2, rel_tol=1e-6)


def test_correlation_leaves_out_stations_with_constant_means(spark, odd, tmp_dir):
    # Made-up readings, one a minute.
    stations = {"still": [(5, 1), (5, 2), (5, 4)], "twice": [(5, 1), (5, 1)], "dry": [(1, 0), (2, 0), (3, 0)],
                "falling": [(1, 9), (2, 8), (3, 7), (4, 6)]}
    rows = []
    for station, minutes in stations.items():
        for n, values in enumerate(minutes):
            at = dt.datetime(2026, 3, 8, 12, n)
            for topic, value in zip(("temperature", "humidity"), values):
                rows.append((len(rows), topic, 0, len(rows), station, f'{{"{topic}": {value}}}'.encode(), at, at))
    spark.createDataFrame(rows, TOPIC_RECORDS_SCHEMA).write.parquet(f"{tmp_dir}/topic_records.parquet")
    spark.read.parquet(f"{odd}/metric_specs.parquet").write.parquet(f"{tmp_dir}/metric_specs.parquet")
    (found,) = analytics.temperature_humidity_correlation(spark, tmp_dir).collect()
    assert (found.station, found.minutes) == ("falling", 4) and math.isclose(found.correlation, -1)


def test_station_wide_snapshot(spark, odd):
    a = bf.accepted(odd, True)
    a = a[a["msg_key"].notna()]
    last = a.groupby(["msg_key", "metric"])["reading"].last().unstack("metric")
    exp = pd.DataFrame({"station": last.index,
                        "latest_temperature": last.get("temperature"), "latest_humidity": last.get("humidity"),
                        "latest_pressure": last.get("pressure"),
                        "last_seen": a.groupby("msg_key")["appended_at"].max().reindex(last.index)})
    assert_same_rows(analytics.station_wide_snapshot(spark, odd), exp.reset_index(drop=True))


def test_hourly_and_sliding_windows(spark, odd, acc):
    a = acc.assign(hour_start=acc["created_at"].dt.floor("h"),
                   late=(acc["appended_at"] - acc["created_at"]).dt.total_seconds() > 60)
    exp = a.groupby(["metric", "hour_start"]).agg(readings=("reading", "size"), mean_reading=("reading", "mean"),
                                                   late_readings=("late", "sum")).reset_index()
    assert_same_rows(analytics.hourly_event_time_average(spark, odd), exp)
    parts = []
    base = acc["created_at"].dt.floor("min")
    for k in range(10):
        parts.append(acc.assign(window_start=base - pd.Timedelta(minutes=k)))
    w = pd.concat(parts)
    exp = w.groupby(["metric", "window_start"]).agg(readings=("reading", "size"),
                                                     mean_reading=("reading", "mean")).reset_index()
    exp.insert(2, "window_end", exp["window_start"] + pd.Timedelta(minutes=10))
    assert_same_rows(analytics.sliding_window_average(spark, odd), exp)


def test_minute_ohlc(spark, odd, acc):
    a = acc.assign(minute=acc["appended_at"].dt.floor("min"))
    exp = a.groupby(["metric", "minute"])["reading"].agg(open="first", high="max", low="min", close="last",
                                                          readings="size").reset_index()
    assert_same_rows(analytics.minute_ohlc_downsample(spark, odd), exp)


def test_trailing_moving_average(spark, odd):
    a = bf.accepted(odd, True)
    parts = []
    for metric, g in a.groupby("metric"):
        r = g["reading"].rolling(100, min_periods=1)
        parts.append(g.assign(window_count=r.count().astype("int64"), moving_average=r.mean()))
    exp = pd.concat(parts)[["metric", "log_partition", "log_offset", "reading", "window_count", "moving_average"]]
    assert_same_rows(analytics.trailing_moving_average(spark, odd), exp)
    # Small chunks force many chunk boundaries; the result must not change.
    assert_same_rows(analytics.trailing_moving_average(spark, odd, chunk_rows=250), exp)


@pytest.mark.parametrize("alpha", [0.1, 0.001])
def test_exponential_moving_average(spark, odd, alpha):
    a = bf.accepted(odd, True)
    parts = []
    for metric, g in a.groupby("metric"):
        ema, out = None, []
        for x in g["reading"]:
            ema = x if ema is None else alpha * x + (1 - alpha) * ema
            out.append(ema)
        parts.append(g.assign(position=np.arange(1, len(g) + 1), ema=out))
    exp = pd.concat(parts)[["metric", "log_partition", "log_offset", "position", "ema"]]
    assert_same_rows(analytics.exponential_moving_average(spark, odd, alpha), exp)
    assert_same_rows(analytics.exponential_moving_average(spark, odd, alpha, chunk_rows=300), exp)


def test_forward_filled_minute_series(spark, odd, acc):
    parts = []
    a = acc.assign(minute=acc["appended_at"].dt.floor("min"))
    for metric, g in a.groupby("metric"):
        last = g.groupby("minute")["reading"].last()
        grid = pd.date_range(last.index.min(), last.index.max(), freq="min")
        s = last.reindex(grid)
        parts.append(pd.DataFrame({"metric": metric, "minute": grid, "value": s.ffill().to_numpy(),
                                   "filled": s.isna().to_numpy()}))
    assert_same_rows(analytics.forward_filled_minute_series(spark, odd), pd.concat(parts))


def test_sketch_bounds(spark, odd, acc):
    got = analytics.approx_quantiles_per_metric(spark, odd).toPandas().set_index("metric")
    for metric, g in acc.groupby("metric"):
        v = np.sort(g["reading"].to_numpy())
        n = len(v)
        assert got.loc[metric, "readings"] == n
        for col, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            value = got.loc[metric, col]
            ranks = np.nonzero(v == value)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - math.ceil(p * n))) <= 0.01 * n
    d = analytics.approx_distinct_stations_daily(spark, odd).toPandas()
    a = acc.assign(day=acc["appended_at"].dt.date)
    exact = a.groupby(["metric", "day"]).agg(readings=("reading", "size"), stations=("msg_key", "nunique"))
    m = d.merge(exact.reset_index(), on=["metric", "day"])
    assert len(m) == len(exact) == len(d)
    assert (m["readings_x"] == m["readings_y"]).all()
    assert ((m["stations_x"] - m["stations_y"]).abs() <= 0.05 * m["stations_y"]).all()


def test_heavy_hitters(spark, odd, acc):
    got = analytics.heavy_hitter_stations(spark, odd).toPandas()
    for metric, g in acc.groupby("metric"):
        n = len(g)
        counts = g["msg_key"].value_counts()
        must = set(counts[counts >= 0.05 * n].index)
        mine = got[got["metric"] == metric].set_index("station")
        assert must <= set(mine.index)
        for station, r in mine.iterrows():
            assert counts[station] >= 0.04 * n
            assert abs(r["readings"] - counts[station]) <= 0.01 * n
            assert math.isclose(r["share"], r["readings"] / n)
