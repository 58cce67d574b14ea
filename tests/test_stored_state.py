"""Stored history and stored summaries against plain versions over all records."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyfold.operators.stored_history import land_readings, read_history
from skyfold.operators.summaries import hourly_summaries, merged_quantiles
from skyfold.plans import state
from tests import brute_force as bf
from tests.compare import assert_same_rows

KEY = ["metric", "log_partition", "log_offset"]


def running(readings):
    out = readings.sort_values(bf.ORDER).copy()
    groups = out.groupby("metric")["reading"]
    out["count"] = groups.cumcount() + 1
    out["walking_average"] = groups.cumsum() / out["count"]
    return out[[*KEY, "count", "walking_average"]]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_late_day_corrects_the_history(spark, request, folder):
    root = request.getfixturevalue(folder)
    readings = bf.accepted(root, True)
    first = running(readings[readings["appended_at"].dt.date != pd.Timestamp("2026-03-10").date()])
    expected = running(readings).merge(
        first.rename(columns={"count": "first_count", "walking_average": "first_average"}), on=KEY, how="left")
    assert_same_rows(state.corrected_history(spark, root), expected)


def test_landings_in_any_order_give_the_same_history(spark, odd, tmp_dir):
    readings = bf.accepted(odd, True)[[*KEY, "appended_at", "reading"]]
    frame = spark.createDataFrame(readings, "metric string, log_partition int, log_offset long, "
                                            "appended_at timestamp_ntz, reading double")
    # Five landings of arbitrary records, and one of them twice.
    for part in (3, 0, 4, 1, 2, 4):
        land_readings(frame.where(F.col("log_offset") % 5 == part), tmp_dir)
    got = read_history(spark, tmp_dir)
    assert_same_rows(got.select(*KEY, "count", "walking_average"), running(readings))
    assert land_readings(frame.limit(0), tmp_dir) == 7
    assert read_history(spark, tmp_dir).count() == len(readings)


def test_a_landing_writes_only_its_own_days(spark, odd, tmp_dir):
    readings = bf.accepted(odd, True)[[*KEY, "appended_at", "reading"]]
    frame = spark.createDataFrame(readings, "metric string, log_partition int, log_offset long, "
                                            "appended_at timestamp_ntz, reading double")
    late = F.col("appended_at").cast("date") == F.lit("2026-03-10").cast("date")
    land_readings(frame.where(~late), tmp_dir)
    land_readings(frame.where(late), tmp_dir)
    days = spark.read.parquet(f"{tmp_dir}/rows").where("version = 2").select("day").distinct().collect()
    assert [str(r["day"]) for r in days] == ["2026-03-10"]


def rank_error(values, found, share):
    """How far the nearest rank of ``found`` among ``values`` is from the wanted one."""
    values = np.sort(values)
    low, high = np.searchsorted(values, found) + 1, np.searchsorted(values, found, "right")
    assert low <= high, "not one of the readings"
    wanted = int(np.ceil(round(share * len(values), 9)))
    return max(low - wanted, wanted - high, 0)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_quantiles_of_periods(spark, request, folder):
    root = request.getfixturevalue(folder)
    readings = bf.accepted(root)
    rows = state.quantiles_of_any_period(spark, root).collect()
    found = {(r["period_start"], r["metric"]) for r in rows}
    for start, end in state.PERIODS:
        inside = readings[(readings["appended_at"] >= start) & (readings["appended_at"] < end)]
        assert {m for s, m in found if s == pd.Timestamp(start)} == set(inside["metric"])
        for row in (r for r in rows if r["period_start"] == pd.Timestamp(start)):
            values = inside.loc[inside["metric"] == row["metric"], "reading"].to_numpy()
            assert row["readings"] == len(values)
            for name, share in state.SHARES.items():
                assert rank_error(values, row[name], share) <= 0.01 * len(values)


@pytest.mark.parametrize("per_hour", [1, 7, 99, 250, 251, 3000])
def test_error_does_not_grow_with_the_hours_merged(spark, per_hour):
    rng = np.random.default_rng(per_hour)
    hours = 40
    values = np.round(rng.normal(np.repeat(rng.normal(0, 5, hours), per_hour), 1), 2)
    times = np.repeat(pd.date_range("2026-03-01", periods=hours, freq="h"), per_hour)
    frame = spark.createDataFrame(pd.DataFrame({"metric": "m", "appended_at": times, "reading": values}),
                                  "metric string, appended_at timestamp_ntz, reading double")
    shares = {f"q{n}": n / 20 for n in range(1, 20)}
    row = merged_quantiles(hourly_summaries(frame), ["metric"], shares).first()
    assert row["readings"] == len(values)
    for name, share in shares.items():
        allowed = 0 if per_hour < 250 else 0.003 * len(values)
        assert rank_error(values, row[name], share) <= allowed
