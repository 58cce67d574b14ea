"""Batch jobs over the walking-average statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.encode import result_message
from skyfold.operators import history
from skyfold.operators.stats import latest_and_average as fold
from skyfold.plans.context import JobContext
from skyfold.session import materialize, written
from skyfold.operators.records import accepted_readings
from skyfold.spec import RESULT_KEY, lookup, topic_filter

STATS_COLUMNS = ["metric", "count", "sum", "latest_value", "walking_average"]


def latest_and_average(spark: SparkSession, root: str) -> DataFrame:
    """Each computed metric's latest accepted reading and the mean of all of them."""
    ctx = JobContext.open(spark, root, computed_only=True)
    return fold(ctx.accepted(), ["metric"]).select(*STATS_COLUMNS)


def running_average(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: one row per accepted reading with the count, sum and mean so far."""
    ctx = JobContext.open(spark, root, computed_only=True)
    readings = materialize(ctx.accepted(["metric", "log_partition", "log_offset", "appended_at", "reading"]))
    return history.running_average(readings).select(
        "metric", "log_partition", "log_offset", "appended_at", "reading", "count", "sum",
        "walking_average")


def coalesced_history(spark: SparkSession, root: str) -> DataFrame:
    """The last version of each metric's statistics in every one-second commit interval."""
    ctx = JobContext.open(spark, root, computed_only=True)
    readings = ctx.accepted(["metric", "log_partition", "log_offset", "appended_at", "reading"])
    return history.bucketed_history(readings, "second").select(
        "metric", "bucket_start", "count", "sum", "latest_value", "walking_average")


def daily_cumulative_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each metric's cumulative statistics as they stood at the end of each UTC day."""
    ctx = JobContext.open(spark, root, computed_only=True)
    readings = ctx.accepted(["metric", "log_partition", "log_offset", "appended_at", "reading"])
    out = history.bucketed_history(readings, "day")
    return out.select("metric", F.to_date("bucket_start").alias("day"), "count", "sum",
                      "latest_value", "walking_average")


def station_latest_and_average(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading and cumulative mean per metric and station (the record key)."""
    ctx = JobContext.open(spark, root, computed_only=True)
    readings = ctx.accepted().withColumnRenamed("msg_key", "station")
    return fold(readings, ["metric", "station"]).select(
        "metric", "station", "count", "sum", "latest_value", "walking_average")


def start_offsets(records: DataFrame, start: str) -> DataFrame:
    """Per (topic, log_partition): the smallest offset appended at or after ``start``.

    This is where a consumer seeking by time resumes each partition.  The
    table has one row per partition, however many records there are.
    """
    at = F.lit(start).cast("timestamp_ntz")
    return (records.where(F.col("appended_at") >= at)
            .groupBy("topic", "log_partition").agg(F.min("log_offset").alias("_start_offset")))


def replay_from_timestamp(spark: SparkSession, root: str, start: str = "2026-03-15 00:00:00") -> DataFrame:
    """Statistics recomputed from a chosen broker time.

    Each partition is read from its start offset (see :func:`start_offsets`)
    on; since broker time never goes back within a partition, those are the
    records appended at or after ``start``, and the scan skips files of earlier ones.
    """
    ctx = JobContext.open(spark, root, computed_only=True)
    records = ctx.tables.topic_records().where(
        topic_filter(ctx.specs) & (F.col("appended_at") >= F.lit(start).cast("timestamp_ntz")))
    positions = written(start_offsets(records, start), "start-offsets")
    resumed = (records.join(positions, on=["topic", "log_partition"], how="inner")
               .where(F.col("log_offset") >= F.col("_start_offset")).drop("_start_offset"))
    return fold(accepted_readings(resumed, ctx.specs), ["metric"]).select(*STATS_COLUMNS)


def encode_results(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the statistics as the keyed JSON message of its result topic."""
    ctx = JobContext.open(spark, root, computed_only=True)
    readings = materialize(ctx.accepted(["metric", "log_partition", "log_offset", "appended_at", "reading"]))
    versions = history.running_average(readings)
    field = lookup(ctx.specs, "metric", "metric", "field_name")
    return versions.select(
        "metric", "log_partition", "log_offset",
        lookup(ctx.specs, "metric", "metric", "result_topic").alias("topic"),
        F.lit(RESULT_KEY).alias("key"),
        result_message(field, F.col("reading"), F.col("walking_average")).alias("payload"),
        "reading", "walking_average")
