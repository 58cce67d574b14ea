"""Quantile summaries that can be merged over any set of hours.

A summary holds the number of readings of an hour and ``POINTS`` evenly spaced
order statistics.  Merging takes the points of all hours together, each with its
share of the hour's readings.  An hour's ranks are off by at most half a share,
so those of a merged period are off by at most the same part of all its
readings, however many hours it joins.  Hours with fewer readings than points
are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.timeutil import floor_time

POINTS = 250
# percentile_approx is off by at most one in this many readings.
ACCURACY = 10_000


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """One summary per metric and hour of arrival, made in one aggregation with partial results."""
    places = [(n + 0.5) / POINTS for n in range(POINTS)]
    return readings.groupBy("metric", floor_time("appended_at", "hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.percentile_approx("reading", places, ACCURACY).alias("points"))


def _weight(place: Column) -> Column:
    """Readings that stand behind a point: whole numbers that add up to all readings of the hour."""
    def upto(n: Column) -> Column:
        return F.floor((n * F.col("readings") * 2 + POINTS) / (2 * POINTS))
    return upto(place + 1) - upto(place)


def merged_quantiles(summaries: DataFrame, keys: list[str], shares: dict[str, float]) -> DataFrame:
    """Number of readings and a value near each share of them, per group of summaries.

    A group's points number at most ``POINTS`` per hour, whatever the number of readings.
    """
    points = summaries.select(*keys, "readings", F.posexplode("points").alias("place", "value")).select(
        *keys, "value", _weight(F.col("place").cast("long")).alias("weight"))
    values = points.where("weight > 0").groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
    group = Window.partitionBy(*keys)
    ranked = values.select(*keys, "value", F.sum("weight").over(group.orderBy("value")).alias("upto"),
                           F.sum("weight").over(group).alias("readings"))
    return ranked.groupBy(*keys).agg(F.first("readings").alias("readings"), *[
        F.min(F.when(F.col("upto") >= F.ceil(F.round(F.lit(share) * F.col("readings"), 6)), F.col("value"))).alias(name)
        for name, share in shares.items()])
