"""Days on which a series jumps to another level.

The best set of jumps is found by trying every start of the last segment, with
the best solution for all days before it.  Starts that can never win again are
pruned, so long series take about linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A jump has to explain this many times the noise, times the logarithm of the days.
PENALTY = 3.0


def best_segments(levels: np.ndarray) -> list[int]:
    """Starts of all segments but the first, for the least squared error plus penalties."""
    n = len(levels)
    noise = float(np.mean(np.diff(levels) ** 2)) / 2 if n > 1 else 0.0
    if not noise:
        return []
    penalty = PENALTY * math.log(n) * noise
    centred = levels - levels.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred ** 2))
    best, jumps, last = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0], jumps[0] = -penalty, -1
    starts = np.zeros(1, int)
    for end in range(1, n + 1):
        error = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cost = best[starts] + error + penalty
        least = cost.min()
        # Of equal minima, apart from rounding, the one with the fewest jumps.
        equal = np.flatnonzero(cost <= least + 1e-9 * noise)
        chosen = equal[np.argmin(jumps[starts[equal]])]
        best[end], jumps[end], last[end] = cost[chosen], jumps[starts[chosen]] + 1, starts[chosen]
        starts = np.append(starts[cost - penalty <= best[end] + 1e-9 * noise], end)
    found, end = [], n
    while last[end]:
        end = int(last[end])
        found.append(end)
    return found[::-1]


def level_shifts(series: DataFrame, keys: list[str], day: str = "day", level: str = "level") -> DataFrame:
    """``shift_day`` and ``shift`` of every jump: the first day of the new level, and by how much it differs.

    ``series`` has one row per day with readings, so a group's rows fit in a task.
    """
    gathered = series.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(day, level))).alias("_days")).select(
        *keys, F.col(f"_days.{day}").alias("days"), F.col(f"_days.{level}").alias("levels"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, days, shifts = [], [], []
            for row in range(batch.num_rows):
                levels = batch["levels"][row].values.to_numpy(zero_copy_only=False)
                starts = best_segments(levels)
                means = [part.mean() for part in np.split(levels, starts)]
                rows += [row] * len(starts)
                days += [batch["days"][row][start].as_py() for start in starts]
                shifts += np.diff(means).tolist()
            names = [*keys, "shift_day", "shift"]
            yield pa.RecordBatch.from_arrays([*[batch[k].take(pa.array(rows, pa.int64())) for k in keys],
                                              pa.array(days, pa.date32()), pa.array(shifts, pa.float64())], names=names)

    types = dict(gathered.dtypes)
    schema = ", ".join([*[f"{k} {types[k]}" for k in keys], "shift_day date", "shift double"])
    return gathered.mapInArrow(find, schema)
