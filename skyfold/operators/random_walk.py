"""The true course of a wandering quantity behind noisy readings, with its uncertainty.

This is a Kalman filter for a random walk, run in parallel.  What the readings of
an hour do to an estimate from before it can be written as five numbers, whatever
that estimate is.  So hours are summed up independently, a short pass over those
sums gives the estimate at the start of each hour, and every hour is then filtered
on its own.  The results are those of one pass over all readings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.timeutil import floor_time, micros
from skyfold.sources.tables import ARRIVAL_ORDER

MICROS_PER_HOUR = 3.6e9
_EFFECT = ("first_at bigint, last_at bigint, gain double, shift double, spread double, pull double, certainty double")
_ROWS = 10_000


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield from zip(*[c.to_pylist() for c in batch.slice(start, _ROWS).columns])


def _write(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield batch()
            held.clear()
    if held:
        yield batch()


def _effect(readings: Iterable[tuple[int, float]], q: float, r: float) -> tuple:
    """What (time, reading) pairs do to an earlier estimate.

    An estimate with mean m and variance v before them becomes
    gain * (m + v * pull) / (1 + v * certainty) + shift, with variance
    gain^2 * v / (1 + v * certainty) + spread.
    """
    first = last = None
    gain, shift, spread, pull, certainty = 1.0, 0.0, 0.0, 0.0, 0.0
    for at, reading in readings:
        wander = 0.0 if last is None else q * (at - last) / MICROS_PER_HOUR
        first, last = at if first is None else first, at
        # The step alone: wandering, then a reading.
        total = wander + r
        keep, weight = r / total, wander / total
        scale = 1 / (1 + spread / total)
        pull += gain * scale * (reading - shift) / total
        certainty += gain * gain * scale / total
        shift = keep * scale * (shift + spread * reading / total) + weight * reading
        spread = keep * keep * scale * spread + keep * wander
        gain *= keep * scale
    return first, last, gain, shift, spread, pull, certainty


def _starts(hours: Iterable[tuple], q: float) -> Iterator[tuple]:
    """The estimate (time, mean, variance) before each hour of one group; none before the first."""
    at = mean = variance = None
    for *place, first, last, gain, shift, spread, pull, certainty in hours:
        yield *place, at, mean, variance
        if at is None:
            mean, variance = gain * pull / certainty + shift, gain * gain / certainty + spread
        else:
            variance += q * (first - at) / MICROS_PER_HOUR
            scale = 1 / (1 + variance * certainty)
            mean, variance = gain * scale * (mean + variance * pull) + shift, gain * gain * scale * variance + spread
        at = last


def _filtered(rows: Iterable[tuple], q: float, r: float) -> Iterator[tuple]:
    """Rows of one hour with estimate and variance; each ends with its reading, time and the hour's start."""
    known = None
    for *row, reading, at, start_at, start_mean, start_variance in rows:
        known = known or (start_at, start_mean, start_variance)
        before, mean, variance = known
        if before is None:
            mean, variance = reading, r
        else:
            variance += q * (at - before) / MICROS_PER_HOUR
            weight = variance / (variance + r)
            mean, variance = mean + weight * (reading - mean), r * weight
        known = at, mean, variance
        yield *row, reading, mean, variance


def _by_group(table: DataFrame, size: int, work: Callable[[Iterable[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Run ``work`` on the rows of each group in turn; groups are equal in the first ``size`` columns and adjacent."""
    target = table.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(target)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_read(batches), key=lambda row: row[:size])
        yield from _write((out for _, rows in groups for out in work(rows)), arrow.names, arrow.types)
    return table.mapInArrow(run, target)


def filter_random_walk(readings: DataFrame, key: str, q: float, r: float) -> DataFrame:
    """Add ``estimate`` and ``variance`` of the true value at each reading, given all readings up to it.

    ``q`` is the variance of its change in an hour, ``r`` that of a reading's
    error.  ``readings`` has the string column ``key``, the arrival order and ``reading``.
    """
    rows = readings.select(key, floor_time("appended_at", "hour").alias("hour"), *ARRIVAL_ORDER, "reading",
                           micros("appended_at").alias("at"))
    place, order = [key, "hour"], [key, "hour", *ARRIVAL_ORDER]
    hours = rows.repartition(*place).sortWithinPartitions(*order).select(*place, "at", "reading")

    def effect(group: Iterable[tuple]) -> Iterator[tuple]:
        first = next(group)
        rest = ((at, reading) for _, _, at, reading in group)
        yield *first[:2], *_effect(_chain(first[2:], rest), q, r)

    def _chain(first, rest):
        yield first
        yield from rest

    effects = _by_group(hours, 2, effect, f"{key} string, hour timestamp_ntz, {_EFFECT}")
    # One row per group and hour.
    starts = _by_group(effects.repartition(key).sortWithinPartitions(*place), 1, lambda group: _starts(group, q),
                       f"{key} string, hour timestamp_ntz, start_at bigint, start_mean double, start_variance double")
    ready = rows.join(starts, place).repartition(*place).sortWithinPartitions(*order).select(
        *order, "reading", "at", "start_at", "start_mean", "start_variance")
    return _by_group(ready, 2, lambda group: _filtered(group, q, r),
                     f"{key} string, hour timestamp_ntz, appended_at timestamp_ntz, log_partition int, log_offset bigint, "
                     "reading double, estimate double, variance double").drop("hour")
