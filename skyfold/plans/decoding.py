"""Jobs about decoding outcomes: statuses, rejects and their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.decode import ACCEPTED, REJECTED, TOMBSTONE, UNKNOWN_FIELD
from skyfold.functions.documents import numeric_member
from skyfold.functions.timeutil import floor_time
from skyfold.operators.records import distinct_records
from skyfold.operators.stats import latest_and_average
from skyfold.plans.context import JobContext
from skyfold.session import materialize, new_work_dir
from skyfold.sources.sinks import insert_new, path_exists, read_table
from skyfold.sources.tables import RECORD_KEY
from skyfold.spec import lookup


def decode_readings(spark: SparkSession, root: str) -> DataFrame:
    """Strict decoding of every distinct subscribed record into a status and a reading."""
    ctx = JobContext.open(spark, root)
    return ctx.decoded(["topic", "log_partition", "log_offset", "metric", "status", "reading"])


def decode_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records and landed rows per metric and decoding status."""
    ctx = JobContext.open(spark, root)
    per_record = (ctx.decoded_with_copies()
                  .groupBy(*RECORD_KEY, "metric", "status").agg(F.count(F.lit(1)).alias("copies")))
    return (per_record.groupBy("metric", "status")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("copies").cast("long").alias("landed_rows")))


def rejected_records(ctx: JobContext) -> DataFrame:
    """Distinct rejected records with their reason and original bytes."""
    rejected = ctx.decoded_with_copies().where(F.col("status").isin(*REJECTED))
    return distinct_records(rejected.select(
        "topic", "log_partition", "log_offset", "metric", "status", "payload", "msg_key", "appended_at"))


def write_quarantine(rejected: DataFrame, path: str) -> dict[str, int]:
    """Add rejects to a quarantine table partitioned by metric and status; those it holds stay, each once.

    The reject count per status of this write is gathered with an observation
    on the write itself rather than a second pass, stored beside the table in
    ``_reject_counts`` (a hidden folder that readers of the table skip), and
    returned.
    """
    obs = Observation("quarantine")
    counts = [F.count_if(F.col("status") == F.lit(s)).alias(s) for s in REJECTED]
    if path_exists(rejected.sparkSession, path):
        held = read_table(rejected.sparkSession, path, rejected.schema).select(*RECORD_KEY)
        rejected = rejected.join(held, RECORD_KEY, "left_anti").select(*rejected.columns)
    (rejected.observe(obs, *counts)
     .write.mode("append").partitionBy("metric", "status").parquet(path))
    observed = {k: int(v) for k, v in obs.get.items()}
    report = rejected.sparkSession.createDataFrame(sorted(observed.items()), "status string, records bigint")
    report.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/_reject_counts")
    return observed


def quarantine_rejected_records(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Set every rejected record aside, with reason and bytes, and read the quarantine back."""
    ctx = JobContext.open(spark, root)
    target = path or new_work_dir(spark, "quarantine")
    rejected = rejected_records(ctx)
    write_quarantine(rejected, target)
    back = read_table(spark, target, rejected.schema)
    return back.select("topic", "log_partition", "log_offset", "metric", "status", "payload",
                       "msg_key", "appended_at")


def replay_quarantine(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Recover readings that were rejected only for extra members, and restate the statistics with them.

    An object that also holds the metric's own field with a valid number gives
    that number as its reading.  Recovered readings go to ``path/recovered``,
    each once however often the job runs; the other rejects go to
    ``path/quarantine`` with their bytes.
    """
    ctx = JobContext.open(spark, root, computed_only=True)
    target = path or new_work_dir(spark, "replayed-quarantine")
    field = lookup(ctx.specs, "metric", "metric", "field_name")
    rejected = F.col("status").isin(*REJECTED)
    found = F.when(F.col("status") == F.lit(UNKNOWN_FIELD), numeric_member(F.col("_members"), field))
    decoded = (ctx.decoded_with_copies(keep_members=True).where(rejected | F.col("status").isin(*ACCEPTED))
               .withColumn("found", found))
    records = materialize(distinct_records(decoded.select(
        *RECORD_KEY, "metric", "status", "msg_key", "appended_at", "reading", "found",
        F.when(rejected & F.col("found").isNull(), F.col("payload")).alias("payload"))))
    lost = rejected & F.col("found").isNull()
    write_quarantine(records.where(lost).drop("reading", "found"), f"{target}/quarantine")
    recovered = insert_new(records.where(F.col("found").isNotNull()).select(
        *RECORD_KEY, "metric", "msg_key", "appended_at", F.col("found").alias("reading")),
        f"{target}/recovered", RECORD_KEY, ["metric"])
    accepted = records.where(~rejected).select(*recovered.columns)
    counts = records.groupBy("metric").agg(F.count("found").alias("recovered"), F.count_if(lost).alias("still_rejected"))
    return (latest_and_average(accepted.unionByName(recovered)).join(counts, "metric")
            .select("metric", "recovered", "still_rejected", "count", "sum", "latest_value", "walking_average"))


def unknown_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Unexpected member names in payloads rejected for unknown fields, per metric."""
    ctx = JobContext.open(spark, root)
    field = lookup(ctx.specs, "metric", "metric", "field_name")
    rejects = (ctx.decoded_with_copies(keep_members=True)
               .where(F.col("status") == F.lit(UNKNOWN_FIELD))
               .select(*RECORD_KEY, "metric",
                       F.array_distinct(F.filter(F.map_keys("_members"), lambda k: k != field)).alias("names")))
    names = distinct_records(rejects).select("metric", F.explode("names").alias("member_name"))
    return names.groupBy("metric", "member_name").agg(F.count(F.lit(1)).alias("records"))


def reject_rate_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Share of each station's non-tombstone records that decoding rejects."""
    ctx = JobContext.open(spark, root)
    decoded = ctx.decoded(["topic", "log_partition", "log_offset", "msg_key", "status"])
    out = (decoded.where(F.col("status") != F.lit(TOMBSTONE))
           .groupBy(F.col("msg_key").alias("station"))
           .agg(F.count(F.lit(1)).alias("records"),
                F.count_if(F.col("status").isin(*REJECTED)).alias("rejected")))
    return out.withColumn("reject_rate", F.col("rejected") / F.col("records"))


# A station-hour is a burst when its reject rate is at least this many times the
# station's long-run rate (and at least BURST_MIN_RATE), with at least BURST_MIN_REJECTS rejects.
BURST_FACTOR = 2.0
BURST_MIN_RATE = 0.5
BURST_MIN_REJECTS = 3


def station_reject_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Station-hours whose reject rate jumps well above the station's own long-run rate.

    A device that starts sending garbage shows up here before it moves its
    overall reject rate.  Counts are over distinct non-tombstone records by hour
    of arrival; both the hourly and the long-run counts are grouped aggregates,
    so a busy station is pre-counted in every task.
    """
    ctx = JobContext.open(spark, root)
    decoded = (ctx.decoded(["topic", "log_partition", "log_offset", "msg_key", "appended_at", "status"])
               .where((F.col("status") != F.lit(TOMBSTONE)) & F.col("msg_key").isNotNull()))
    hourly = (decoded.groupBy(F.col("msg_key").alias("station"), floor_time("appended_at", "hour").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_if(F.col("status").isin(*REJECTED)).alias("rejected")))
    baseline = hourly.groupBy("station").agg(
        (F.sum("rejected") / F.sum("records")).alias("baseline_rate"))
    rated = (hourly.join(baseline, on="station", how="inner")
             .withColumn("reject_rate", F.col("rejected") / F.col("records")))
    burst = ((F.col("rejected") >= BURST_MIN_REJECTS) & (F.col("reject_rate") >= BURST_MIN_RATE)
             & (F.col("reject_rate") >= F.lit(BURST_FACTOR) * F.col("baseline_rate")))
    return rated.where(burst).select("station", "hour_start", "records", "rejected", "reject_rate", "baseline_rate")


def daily_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per metric and UTC day of arrival: accepted and rejected counts and reading range."""
    ctx = JobContext.open(spark, root)
    decoded = ctx.decoded(["topic", "log_partition", "log_offset", "appended_at", "metric", "status", "reading"])
    accepted = F.col("status").isin(*ACCEPTED)
    reading = F.when(accepted, F.col("reading"))
    return (decoded.groupBy("metric", F.to_date("appended_at").alias("day"))
            .agg(F.count_if(accepted).alias("accepted"),
                 F.count_if(F.col("status").isin(*REJECTED)).alias("rejected"),
                 F.min(reading).alias("min_reading"), F.max(reading).alias("max_reading"),
                 F.avg(reading).alias("mean_reading")))
