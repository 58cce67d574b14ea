"""The walking-average fold: count, sum and latest reading, and their mean.

The fold is associative, so it is one grouped aggregate that Spark splits
into a map-side partial and a final merge: only one small partial row per
group and task crosses the shuffle, however hot a group is.  "Latest" is the
reading last in arrival order, taken with ``max_by`` on the order key, which
stays correct after a shuffle (unlike ``last``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.timeutil import epoch
from skyfold.sources.tables import ARRIVAL_ORDER


def arrival_key(order: list[str] | None = None) -> Column:
    """The arrival order of a record as one comparable struct."""
    return F.struct(*[F.col(c) for c in (order or ARRIVAL_ORDER)])


# Offsets are smaller than this, so a time in microseconds fits above them in one decimal.
_OFFSETS = Decimal(10 ** 19)


def place_in_partition() -> Column:
    """(appended_at, log_offset) as one number that rises with both."""
    seconds = (F.col("appended_at") - epoch()).cast("interval second").cast("decimal(20,6)")
    return ((seconds * 1_000_000).cast("decimal(18,0)") * F.lit(_OFFSETS) + F.col("log_offset")).cast("decimal(38,0)")


def fold_columns(reading: str = "reading", order: list[str] | None = None) -> list[Column]:
    """Aggregate expressions of the fold: count, sum and latest value."""
    return [
        F.count(F.lit(1)).alias("count"),
        F.sum(reading).alias("sum"),
        F.max_by(F.col(reading), arrival_key(order)).alias("latest_value"),
    ]


def walking_average(count: str = "count", total: str = "sum") -> Column:
    """Mean so far, unrounded; null rather than an error for a zero count."""
    return F.try_divide(F.col(total), F.col(count).cast("double")).alias("walking_average")


def latest_and_average(readings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per group with count, sum, latest_value and walking_average.

    Grouping is always by a key, so empty input gives no row.  Within a log
    partition, broker time and offset are compared as one number.  That keeps the
    large step a hash aggregate, and only one row per group and partition is
    compared by the whole arrival order.
    """
    keys = keys or ["metric"]
    parts = readings.withColumn("_place", place_in_partition()).groupBy(*keys, "log_partition").agg(
        F.count(F.lit(1)).alias("_count"), F.sum("reading").alias("_sum"),
        F.max_by("reading", "_place").alias("_latest"), F.max("appended_at").alias("appended_at"))
    agg = parts.groupBy(*keys).agg(
        F.sum("_count").alias("count"), F.sum("_sum").alias("sum"),
        F.max_by("_latest", F.struct("appended_at", "log_partition")).alias("latest_value"))
    return agg.select(*keys, "count", "sum", "latest_value", walking_average())
