"""Most similar daily courses against a search through all pairs."""

import numpy as np
import pandas as pd
import pytest

from skyfold.operators.similar_series import fit_cuts, group_of, similar_series
from skyfold.plans.stations import similar_stations
from tests.compare import assert_same_rows
from tests.test_stations import in_range


def plain_nearest(names, series, k=5):
    rows = []
    for i, name in enumerate(names):
        apart = np.sqrt(((series - series[i]) ** 2).mean(axis=1))
        apart[i] = np.inf
        rows += [(name, names[j], apart[j]) for j in np.lexsort((names, apart))[:min(k, len(names) - 1)]]
    return pd.DataFrame(rows, columns=["station", "neighbour", "distance"])


def table(spark, series):
    names = np.array([f"s{i:05}" for i in range(len(series))])
    rows = [(name, values.tolist()) for name, values in zip(names, series)]
    return names, spark.createDataFrame(rows, "station string, course array<double>")


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_similar_stations(spark, request, folder):
    root = request.getfixturevalue(folder)
    readings = in_range(root).query("metric == 'temperature'").dropna(subset=["msg_key"])
    courses = readings.groupby(["msg_key", readings["appended_at"].dt.hour])["reading"].mean().unstack().dropna()
    courses = courses if courses.shape[1] == 24 else courses.iloc[:0]
    assert_same_rows(similar_stations(spark, root), plain_nearest(courses.index.to_numpy(str), courses.to_numpy()))


def test_most_neighbours_are_found_in_small_groups(spark):
    rng, hours = np.random.default_rng(3), np.arange(24)
    level, swing = rng.normal(12, 6, (3000, 1)), rng.gamma(4, 1, (3000, 1))
    series = level + swing * np.sin((hours - 9) * np.pi / 12) + rng.normal(0, 0.5, (3000, 24))
    names, courses = table(spark, series)
    found = similar_series(courses, "station", "course", group=100).toPandas()
    assert (found.groupby("station").size() == 5).all() and found["station"].nunique() == 3000
    assert not (found["station"] == found["neighbour"]).any()
    farthest = plain_nearest(names, series).groupby("station")["distance"].max()
    assert (found["distance"] <= found["station"].map(farthest) + 1e-9).mean() >= 0.9
    position = {name: i for i, name in enumerate(names)}
    a, b = (series[found[c].map(position)] for c in ("station", "neighbour"))
    assert np.allclose(found["distance"], np.sqrt(((a - b) ** 2).mean(axis=1)))


def test_equal_series_are_spread_over_groups(spark):
    series = np.vstack([np.ones((1500, 24)), np.random.default_rng(4).normal(size=(500, 24))])
    names, courses = table(spark, series)
    found = similar_series(courses, "station", "course", group=100).toPandas()
    assert (found[found["station"] < "s01500"]["distance"] == 0).all()
    assert (found.groupby("station").size() == 5).all()


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_series(spark, n):
    names, courses = table(spark, np.random.default_rng(5).normal(size=(n, 24)))
    expected = plain_nearest(names, np.random.default_rng(5).normal(size=(n, 24)))
    assert_same_rows(similar_series(courses, "station", "course"), expected)


def test_groups_are_of_about_equal_size():
    rng = np.random.default_rng(6)
    series = np.vstack([np.ones((3000, 24)), rng.normal(size=(1000, 24))])
    marked = np.column_stack([series, rng.uniform(-1, 1, len(series))])
    sizes = np.bincount(group_of(marked, *fit_cuts(marked, 4, 0)), minlength=16)
    assert sizes.min() > 100 and sizes.max() < 500
