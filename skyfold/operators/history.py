"""Every version of the cumulative statistics, as a backfill over stored readings.

The streaming fold emits a new version of a metric's statistics with each
reading (or each commit).  These operators compute the same versions in
batch with the blocked scans of :mod:`skyfold.operators.sequence`, so no
metric is ever processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.timeutil import floor_time

from skyfold.operators.sequence import exclusive_prefix, running_totals
from skyfold.operators.stats import arrival_key, walking_average
from skyfold.session import materialize
from skyfold.sources.tables import ARRIVAL_ORDER


def running_average(readings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per reading with its 1-based count, the sum so far and their mean."""
    keys = keys or ["metric"]
    totals = running_totals(readings, keys, ARRIVAL_ORDER,
                            {"count": F.lit(1).cast("long"), "sum": F.col("reading")})
    return totals.withColumn("walking_average", walking_average())


def bucketed_history(readings: DataFrame, unit: str, keys: list[str] | None = None,
                     bucket: str = "bucket_start") -> DataFrame:
    """The last version of the statistics in each time bucket of arrival.

    Each (group, bucket) is folded to its count, sum and last reading; the
    cumulative count and sum come from a prefix over the bucket table.
    """
    keys = keys or ["metric"]
    per_bucket = (readings.withColumn(bucket, floor_time(F.col("appended_at"), unit))
                  .groupBy(*keys, bucket)
                  .agg(F.count(F.lit(1)).alias("count"), F.sum("reading").alias("sum"),
                       F.max_by("reading", arrival_key(ARRIVAL_ORDER)).alias("latest_value")))
    # The two-level prefix reads the bucket table twice; it is far smaller than
    # the readings, so it is written once instead of folding the readings twice.
    per_bucket = materialize(per_bucket)
    prefixed = exclusive_prefix(per_bucket, keys, bucket, ["count", "sum"])
    out = prefixed.select(*keys, bucket,
                          (F.col("count_before") + F.col("count")).alias("count"),
                          (F.col("sum_before") + F.col("sum")).alias("sum"),
                          "latest_value")
    return out.withColumn("walking_average", walking_average())
