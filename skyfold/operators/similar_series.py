"""The most similar others of many short series of equal length.

Random projections put series into groups of about equal size, several times
over.  Near series mostly fall on the same side of a projection's median, so
most true neighbours share at least one group, in which every two are compared.
The work grows with the number of series, not with that of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.session import written

# Series of one group on average; up to this many are compared without any projection.
GROUP = 2_000
# Times that all series are put into groups.
ROUNDS = 12
# Series from which the driver learns the medians, at most.
SAMPLE = 100_000


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _marked(rows: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([_matrix(rows["_series"]), rows["_mark"].to_numpy()])


def fit_cuts(sample: np.ndarray, depth: int, seed: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Directions of ``depth`` projections, and the medians of each within the groups of those before it.

    Directions are random mixtures of the sample's rows, so they follow the
    series' own spread, and near series are seldom parted.  The last column is a
    random number for each series; it has just enough weight to part equal ones.
    """
    spread = (sample - sample.mean(axis=0))[:, :-1]
    directions = np.random.default_rng(seed).normal(size=(depth, len(sample))) @ spread
    length = np.linalg.norm(directions, axis=1)
    directions = np.column_stack([directions, np.where(length > 0, 1e-6 * length, 1)])
    group, cuts = np.zeros(len(sample), int), []
    for level, along in enumerate(directions @ sample.T):
        order = np.lexsort((along, group))
        ends = np.searchsorted(group[order], np.arange(2 ** level + 1))
        middle = np.minimum((ends[:-1] + ends[1:]) // 2, len(sample) - 1)
        cuts.append(along[order][middle])
        group = group * 2 + (along >= cuts[-1][group])
    return directions, cuts


def group_of(series: np.ndarray, directions: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The number of each series' group."""
    group = np.zeros(len(series), int)
    for direction, cut in zip(directions, cuts):
        group = group * 2 + (series @ direction >= cut[group])
    return group


def nearest_rows(series: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and root mean squared differences of the ``k`` nearest other rows of each row."""
    k, centred = min(k, len(series) - 1), series - series.mean(axis=0)
    squares, near, apart = (centred ** 2).sum(axis=1), [], []
    # Products round off small distances, so a few more are taken and measured exactly.
    tried = min(2 * k + 5, len(series) - 1)
    for start in range(0, len(series), 256):
        block = np.arange(start, min(start + 256, len(series)))
        rough = squares - 2 * centred[block] @ centred.T
        rough[block - start, block] = np.inf
        found = np.argpartition(rough, tried - 1, axis=1)[:, :tried]
        exact = np.sqrt(((series[found] - series[block, None]) ** 2).mean(axis=2))
        order = np.argsort(exact, axis=1, kind="stable")[:, :k]
        near.append(np.take_along_axis(found, order, axis=1))
        apart.append(np.take_along_axis(exact, order, axis=1))
    return np.concatenate(near), np.concatenate(apart)


def similar_series(series: DataFrame, key: str, values: str, k: int = 5, group: int = GROUP,
                   rounds: int = ROUNDS) -> DataFrame:
    """``key``, ``neighbour`` and ``distance`` of the ``k`` nearest other series found for each one.

    ``series`` has one row per ``key``, with an array of doubles of one length,
    none of them null.  The distance is the root of the mean squared difference.
    With fewer than ``k`` others all are returned.  Where there are more series
    than fit into one ``group``, a true neighbour can be missed.
    """
    table = written(series.select(F.col(key).alias("_key"), F.col(values).cast("array<double>").alias("_series"),
                                  (F.xxhash64(key) / 2.0 ** 63).alias("_mark")), "series")
    size, kind = table.count(), dict(table.dtypes)["_key"]
    depth = max(int(np.ceil(np.log2(size / group))), 0) if size else 0
    trees = [([], [])]
    if depth:
        chosen = table.where(F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(1_000_000)) < int(1e6 * min(0.9 * SAMPLE / size, 1)))
        sample = np.concatenate([_marked(batch) for batch in chosen.limit(SAMPLE).toArrow().to_batches() if len(batch)])
        trees = [fit_cuts(sample, depth, seed) for seed in range(rounds)]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, tree in enumerate(trees if len(batch) else []):
                groups = group_of(_marked(batch), *tree)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), number), pa.int32()), pa.array(groups, pa.int64()),
                                                  batch["_key"], batch["_series"]], ["_round", "_group", "_key", "_series"])

    def compare(met: pa.Table) -> pa.Table:
        keys = met["_key"].combine_chunks()
        near, apart = np.zeros((len(met), 0), int), np.zeros((len(met), 0))
        if len(met) > 1:
            near, apart = nearest_rows(_matrix(met["_series"].combine_chunks()), k)
        own = np.repeat(np.arange(len(met)), near.shape[1])
        return pa.table({key: keys.take(pa.array(own)), "neighbour": keys.take(pa.array(near.ravel())),
                         "distance": pa.array(apart.ravel(), pa.float64())})

    grouped = table.mapInArrow(assign, f"_round int, _group long, _key {kind}, _series array<double>")
    found = grouped.groupBy("_round", "_group").applyInArrow(compare, f"{key} {kind}, neighbour {kind}, distance double")
    # At most ``rounds * k`` rows per series.
    nearest = Window.partitionBy(key).orderBy("distance", "neighbour")
    return (found.groupBy(key, "neighbour").agg(F.min("distance").alias("distance"))
            .withColumn("_nth", F.row_number().over(nearest)).where(F.col("_nth") <= k).drop("_nth"))
