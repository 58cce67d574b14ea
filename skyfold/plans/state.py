"""Jobs that keep statistics in stored tables between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators.records import accepted_readings
from skyfold.operators.stats import arrival_key, walking_average
from skyfold.operators.stored_history import land_readings, read_history
from skyfold.operators.summaries import hourly_summaries, merged_quantiles
from skyfold.plans.context import JobContext
from skyfold.session import materialize, new_work_dir, written
from skyfold.sources.sinks import read_latest_version, read_table, upsert_by_key
from skyfold.sources.tables import ARRIVAL_ORDER

READING_COLUMNS = ["metric", "log_partition", "log_offset", "appended_at", "reading"]


def accumulate(readings: DataFrame) -> DataFrame:
    """Per metric: count, sum, latest reading and the arrival key of that reading."""
    key = arrival_key(ARRIVAL_ORDER)
    return readings.groupBy("metric").agg(
        F.count(F.lit(1)).alias("count"), F.sum("reading").alias("sum"),
        F.max_by("reading", key).alias("latest_value"), F.max(key).alias("latest_key"))


def combine(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two accumulators per metric: counts and sums add; the later reading is latest."""
    a = earlier.alias("a")
    b = later.alias("b")
    joined = a.join(b, on="metric", how="full_outer")
    later_wins = F.col("a.latest_key").isNull() | (F.col("b.latest_key") > F.col("a.latest_key"))
    return joined.select(
        "metric",
        (F.coalesce("a.count", F.lit(0)) + F.coalesce("b.count", F.lit(0))).alias("count"),
        (F.coalesce("a.sum", F.lit(0.0)) + F.coalesce("b.sum", F.lit(0.0))).alias("sum"),
        F.when(later_wins & F.col("b.latest_key").isNotNull(), F.col("b.latest_value"))
        .otherwise(F.col("a.latest_value")).alias("latest_value"),
        F.greatest("a.latest_key", "b.latest_key").alias("latest_key"))


def incremental_stats_merge(spark: SparkSession, root: str, cutoff: str = "2026-03-16 00:00:00",
                            path: str | None = None) -> DataFrame:
    """Statistics from stored accumulators plus the records after their cutoff.

    The first run folds the records appended before ``cutoff`` and stores the
    accumulators; the second reads only records at or after ``cutoff`` (the
    filter reaches the Parquet scan) and combines them with what was stored.
    Copies carry the same broker time, so none straddles the cutoff.
    """
    ctx = JobContext.open(spark, root, computed_only=True)
    target = path or new_work_dir(spark, "accumulators")
    at = F.lit(cutoff).cast("timestamp_ntz")
    records = ctx.tables.topic_records()
    before = accepted_readings(records.where(F.col("appended_at") < at), ctx.specs, READING_COLUMNS)
    stored_acc = accumulate(before)
    stored_acc.write.mode("overwrite").parquet(target)
    stored = read_table(spark, target, stored_acc.schema)
    after = accepted_readings(records.where(F.col("appended_at") >= at), ctx.specs, READING_COLUMNS)
    merged = combine(stored, accumulate(after))
    return merged.select("metric", "count", "sum", "latest_value", walking_average())


def merge_slice(spark: SparkSession, path: str, readings: DataFrame) -> DataFrame:
    """Fold one slice of readings into the current-state table keyed by metric.

    Readings at or before a metric's stored high-water mark (the arrival key of
    its latest reading) are already counted and are skipped, so running a slice
    twice changes nothing.  Only metrics that received new readings are
    rewritten; the others keep their rows.
    """
    current, _ = read_latest_version(spark, path)
    fresh = readings
    if current is not None:
        marks = current.select("metric", F.col("latest_key").alias("_mark"))
        fresh = (readings.join(marks, on="metric", how="left")
                 .where(F.col("_mark").isNull() | (arrival_key(ARRIVAL_ORDER) > F.col("_mark"))).drop("_mark"))
    partial = materialize(accumulate(fresh).withColumn("updated_through", F.col("latest_key.appended_at")))
    if current is None:
        changed = partial
    else:
        changed = (combine(current.drop("walking_average", "updated_through"), partial.drop("updated_through"))
                   .join(partial.select("metric", "updated_through"), on="metric", how="inner"))
    changed = changed.select("metric", "count", "sum", "latest_value", walking_average(), "updated_through",
                             "latest_key")
    return upsert_by_key(spark, changed, path, ["metric"])


def upsert_latest_stats(spark: SparkSession, root: str, slices: int = 2, path: str | None = None) -> DataFrame:
    """Statistics merged slice by slice of arrival time into a table keyed by metric.

    The time range of the records is cut into ``slices`` equal intervals; each
    slice reads only its own records (a pushed-down time filter) and is merged
    in order.  The last slice is merged a second time, as a rerun would, and
    leaves the table unchanged.
    """
    ctx = JobContext.open(spark, root, computed_only=True)
    target = path or new_work_dir(spark, "current-stats")
    records = ctx.tables.topic_records()
    lo, hi = records.agg(F.min("appended_at"), F.max("appended_at")).first()
    if lo is None:
        return spark.createDataFrame([], "metric string, count bigint, sum double, latest_value double, "
                                         "walking_average double, updated_through timestamp_ntz")
    step = (hi - lo) / slices
    cuts = [lo + step * i for i in range(1, slices)]
    bounds = list(zip([None, *cuts], [*cuts, None]))
    table = None
    for start, end in bounds + bounds[-1:]:
        part = records
        if start is not None:
            part = part.where(F.col("appended_at") >= F.lit(start).cast("timestamp_ntz"))
        if end is not None:
            part = part.where(F.col("appended_at") < F.lit(end).cast("timestamp_ntz"))
        table = merge_slice(spark, target, accepted_readings(part, ctx.specs, READING_COLUMNS))
    return table.select("metric", "count", "sum", "latest_value", "walking_average", "updated_through")


def corrected_history(spark: SparkSession, root: str, late_day: str = "2026-03-10", path: str | None = None) -> DataFrame:
    """The history of running averages after the records of one day landed late, beside what it said before.

    The late records correct the stored history; records that landed before are not read again.
    """
    ctx = JobContext.open(spark, root, computed_only=True)
    target = path or new_work_dir(spark, "history")
    day = F.lit(late_day).cast("timestamp_ntz")
    late = (F.col("appended_at") >= day) & (F.col("appended_at") < day + F.expr("interval 1 day"))
    records = ctx.tables.topic_records()
    first = land_readings(accepted_readings(records.where(~late), ctx.specs, READING_COLUMNS), target)
    land_readings(accepted_readings(records.where(late), ctx.specs, READING_COLUMNS), target)
    key = ["metric", "log_partition", "log_offset"]
    before = read_history(spark, target, first).select(
        *key, F.col("count").alias("first_count"), F.col("walking_average").alias("first_average"))
    return (read_history(spark, target).select(*key, "count", "walking_average")
            .join(before, key, "left"))


# Periods that are reported by default: a month, a week and a half, an hour.
PERIODS = (("2026-03-01 00:00", "2026-04-01 00:00"), ("2026-03-09 06:00", "2026-03-16 18:00"),
           ("2026-03-20 12:00", "2026-03-20 13:00"))
SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def quantiles_of_any_period(spark: SparkSession, root: str, periods: tuple[tuple[str, str], ...] = PERIODS) -> DataFrame:
    """Percentiles of each metric for ranges of full hours, from stored hourly summaries alone.

    The records are read once, to store the summaries.  Returned values are
    readings whose rank is at most 0.3% of all readings off.
    """
    ctx = JobContext.open(spark, root)
    summaries = written(hourly_summaries(ctx.accepted(["metric", "appended_at", "reading"])), "summaries")
    asked = spark.createDataFrame(sorted(set(periods)), "start string, end string").select(
        F.to_timestamp_ntz("start").alias("period_start"), F.to_timestamp_ntz("end").alias("period_end"))
    within = (F.col("hour_start") >= F.col("period_start")) & (F.col("hour_start") < F.col("period_end"))
    # The list of periods came from the caller; it is broadcast to the summaries.
    return merged_quantiles(summaries.join(F.broadcast(asked), within), ["period_start", "period_end", "metric"],
                            SHARES).select("period_start", "period_end", "metric", "readings", *SHARES)
