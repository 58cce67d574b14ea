"""Jobs that audit landing: copies, gaps, ordering, lateness and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.timeutil import floor_time, micros, seconds_between

from skyfold.operators.ranks import select_ranks
from skyfold.operators.records import distinct_records
from skyfold.operators.sequence import with_previous
from skyfold.session import materialize
from skyfold.sources.tables import RECORD_KEY, SensorTables
from skyfold.spec import input_topics, load_specs

# Device clocks that were never set report a time before the epoch.
EPOCH = "1970-01-01 00:00:00"
# A record is late when the broker appended it more than this after the device made it.
LATE_AFTER_SECONDS = 60


# Offsets per block when scanning a partition in offset order.
OFFSET_BLOCK = 1 << 16


def _seconds_between(later: str, earlier: str) -> F.Column:
    """``later - earlier`` in (fractional) seconds, for zone-less timestamps."""
    return seconds_between(earlier, later)


def _offset_block() -> F.Column:
    return F.floor(F.col("log_offset") / F.lit(OFFSET_BLOCK)).cast("long")


def _epoch() -> F.Column:
    return F.lit(EPOCH).cast("timestamp_ntz")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and day: records that are on time, late, ahead of the broker, or unset."""
    records = distinct_records(SensorTables(spark, root).topic_records()
                               .select(*RECORD_KEY, "created_at", "appended_at"))
    lag = _seconds_between("appended_at", "created_at")
    unset = F.col("created_at") < _epoch()
    cls = (F.when(unset, "unset").when(lag > LATE_AFTER_SECONDS, "late")
           .when(lag < 0, "ahead").otherwise("on_time"))
    return (records.withColumn("_class", cls).withColumn("_lag", F.when(~unset, lag))
            .groupBy("topic", F.to_date("appended_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 *[F.count_if(F.col("_class") == c).alias(c) for c in ("on_time", "late", "ahead", "unset")],
                 F.max("_lag").alias("max_lag_seconds")))


def dedupe_topic_records(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Exactly-once view of the landed records, written as a table partitioned by topic and read back.

    The table goes to ``path`` (by default a new folder under the checkpoint
    root).  Records it already holds stay as they are and only new ones are
    added, so rerunning leaves one row per record.
    """
    from skyfold.session import new_work_dir
    from skyfold.sources.sinks import insert_new
    target = path or new_work_dir(spark, "distinct-records")
    records = distinct_records(SensorTables(spark, root).topic_records())
    cols = ["record_id", "topic", "log_partition", "log_offset", "msg_key", "payload", "created_at", "appended_at"]
    return insert_new(records, target, RECORD_KEY, ["topic"]).select(*cols)


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Copies per topic partition: landed rows, records, duplicated records, extra copies."""
    records = SensorTables(spark, root).topic_records()
    per_record = records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return (per_record.groupBy("topic", "log_partition")
            .agg(F.sum("copies").cast("long").alias("landed_rows"),
                 F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("copies") > 1).alias("duplicated_records"))
            .withColumn("extra_copies", F.col("landed_rows") - F.col("records")))


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    records = materialize(distinct_records(SensorTables(spark, root).topic_records()
                                           .select(*RECORD_KEY, "appended_at")))
    keys = ["topic", "log_partition"]
    prev = with_previous(records, keys, ["log_offset"], ["log_offset", "appended_at"], block=_offset_block())
    gaps = prev.where(F.col("prev_log_offset").isNotNull() &
                      (F.col("log_offset") - F.col("prev_log_offset") > 1))
    return gaps.select(
        "topic", "log_partition",
        (F.col("prev_log_offset") + 1).alias("first_missing"),
        (F.col("log_offset") - 1).alias("last_missing"),
        (F.col("log_offset") - F.col("prev_log_offset") - 1).alias("missing"),
        F.col("prev_appended_at").alias("before_at"),
        F.col("appended_at").alias("after_at"))


def partition_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Records whose broker time is earlier than that of the previous offset."""
    records = materialize(distinct_records(SensorTables(spark, root).topic_records()
                                           .select(*RECORD_KEY, "appended_at")))
    # Blocks are offset ranges, so the scan does not rely on the times it checks.
    prev = with_previous(records, ["topic", "log_partition"], ["log_offset"], ["log_offset", "appended_at"],
                         block=_offset_block())
    return (prev.where(F.col("appended_at") < F.col("prev_appended_at"))
            .select("topic", "log_partition", "log_offset", "appended_at",
                    F.col("prev_log_offset").alias("prev_offset"), "prev_appended_at"))


def bridge_loss_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Publishes against landed records per subscribed topic and hour."""
    tables = SensorTables(spark, root)
    topics = input_topics(load_specs(tables.metric_specs()))
    published = (tables.mqtt_publishes().where(F.col("mqtt_topic").isin(topics))
                 .select(F.col("mqtt_topic").alias("topic"), "pub_id", "received_at")
                 .distinct()
                 .groupBy("topic", floor_time("received_at", "hour").alias("hour_start"))
                 .agg(F.count(F.lit(1)).alias("published")))
    landed = (distinct_records(tables.topic_records().where(F.col("topic").isin(topics))
                               .select(*RECORD_KEY, "appended_at"))
              .groupBy("topic", floor_time("appended_at", "hour").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("landed")))
    joined = published.join(landed, on=["topic", "hour_start"], how="full_outer")
    return joined.select("topic", "hour_start",
                         F.coalesce("published", F.lit(0)).alias("published"),
                         F.coalesce("landed", F.lit(0)).alias("landed"),
                         (F.coalesce("published", F.lit(0)) - F.coalesce("landed", F.lit(0))).alias("difference"))


def unsubscribed_topic_audit(spark: SparkSession, root: str) -> DataFrame:
    """Topics holding records that feed no metric, such as misspelled names."""
    tables = SensorTables(spark, root)
    topics = input_topics(load_specs(tables.metric_specs()))
    records = tables.topic_records().where(~F.col("topic").isin(topics))
    distinct = distinct_records(records.select(*RECORD_KEY, "msg_key", "appended_at"))
    return (distinct.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("msg_key").alias("stations"),
                 F.min("appended_at").alias("first_seen"), F.max("appended_at").alias("last_seen")))


def ingest_rate_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and day: records, and the busiest second with its count."""
    records = distinct_records(SensorTables(spark, root).topic_records().select(*RECORD_KEY, "appended_at"))
    per_second = (records.groupBy("topic", floor_time("appended_at", "second").alias("second"))
                  .agg(F.count(F.lit(1)).alias("n")))
    # Busiest second: largest count, then earliest second.
    earliness = -micros("second")
    return (per_second.groupBy("topic", F.to_date("second").alias("day"))
            .agg(F.sum("n").cast("long").alias("records"),
                 F.max("n").alias("peak_records"),
                 F.max_by("second", F.struct("n", earliness)).alias("peak_second")))


def delivery_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank p50, p95 and p99 of device-to-broker delay per topic."""
    records = distinct_records(SensorTables(spark, root).topic_records()
                               .where(F.col("created_at") >= _epoch())
                               .select(*RECORD_KEY, "created_at", "appended_at"))
    latency = materialize(records.select("topic", _seconds_between("appended_at", "created_at").alias("latency")))
    n = F.col("n")
    targets = {p: (q, F.ceil(F.lit(q) * n).cast("long")) for p, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))}
    out = select_ranks(latency, ["topic"], "latency", targets)
    return out.select("topic", F.col("n").alias("records"), "p50", "p95", "p99")


def archive_by_topic_day(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Archive distinct records in folders by topic and UTC day of arrival.

    Only records that the archive does not hold yet are added, so a rerun or an
    overlapping input leaves every record once and removes none.
    """
    from skyfold.session import new_work_dir
    from skyfold.sources.sinks import insert_new
    target = path or new_work_dir(spark, "archive")
    records = distinct_records(SensorTables(spark, root).topic_records()).withColumn(
        "day", F.to_date("appended_at"))
    back = insert_new(records, target, [*RECORD_KEY, "day"], ["topic", "day"])
    return back.select("topic", "day", "log_partition", "log_offset", "record_id", "msg_key", "payload",
                       "created_at", "appended_at")


# DuckDB statements over the tables registered as views, stating
# what each job above returns; the tests compare the jobs with them.

DISTINCT_TOPIC_RECORDS_SQL = """
SELECT record_id, topic, log_partition, log_offset, msg_key, payload, created_at, appended_at
FROM (SELECT *, row_number() OVER (PARTITION BY topic, log_partition, log_offset ORDER BY record_id) AS rn
      FROM topic_records) WHERE rn = 1
"""

ARCHIVE_BY_TOPIC_DAY_SQL = f"""
SELECT topic, CAST(appended_at AS DATE) AS day, log_partition, log_offset, record_id, msg_key, payload,
       created_at, appended_at
FROM ({DISTINCT_TOPIC_RECORDS_SQL})
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
  SELECT topic, CAST(appended_at AS DATE) AS day, created_at < TIMESTAMP '1970-01-01' AS unset,
         (epoch_us(appended_at) - epoch_us(created_at)) / 1e6 AS lag
  FROM ({DISTINCT_TOPIC_RECORDS_SQL}))
SELECT topic, day, count(*) AS records,
       count(*) FILTER (WHERE NOT unset AND lag <= 60 AND lag >= 0) AS on_time,
       count(*) FILTER (WHERE NOT unset AND lag > 60) AS late,
       count(*) FILTER (WHERE NOT unset AND lag < 0) AS ahead,
       count(*) FILTER (WHERE unset) AS unset,
       max(lag) FILTER (WHERE NOT unset) AS max_lag_seconds
FROM r GROUP BY topic, day
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH per_record AS (
  SELECT topic, log_partition, log_offset, count(*) AS copies FROM topic_records GROUP BY ALL)
SELECT topic, log_partition, sum(copies)::BIGINT AS landed_rows, count(*) AS records,
       count(*) FILTER (WHERE copies > 1) AS duplicated_records, (sum(copies) - count(*))::BIGINT AS extra_copies
FROM per_record GROUP BY ALL
"""

OFFSET_GAP_REPORT_SQL = f"""
WITH d AS (
  SELECT topic, log_partition, log_offset, appended_at,
         lag(log_offset) OVER w AS prev_offset, lag(appended_at) OVER w AS prev_at
  FROM ({DISTINCT_TOPIC_RECORDS_SQL})
  WINDOW w AS (PARTITION BY topic, log_partition ORDER BY log_offset))
SELECT topic, log_partition, prev_offset + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - prev_offset - 1 AS missing, prev_at AS before_at, appended_at AS after_at
FROM d WHERE log_offset - prev_offset > 1
"""

PARTITION_ORDER_CHECK_SQL = f"""
WITH d AS (
  SELECT topic, log_partition, log_offset, appended_at,
         lag(log_offset) OVER w AS prev_offset, lag(appended_at) OVER w AS prev_appended_at
  FROM ({DISTINCT_TOPIC_RECORDS_SQL})
  WINDOW w AS (PARTITION BY topic, log_partition ORDER BY log_offset))
SELECT topic, log_partition, log_offset, appended_at, prev_offset, prev_appended_at
FROM d WHERE appended_at < prev_appended_at
"""

BRIDGE_LOSS_BY_HOUR_SQL = f"""
WITH p AS (
  SELECT mqtt_topic AS topic, date_trunc('hour', received_at) AS hour_start, count(DISTINCT pub_id) AS published
  FROM mqtt_publishes WHERE mqtt_topic IN (SELECT input_topic FROM metric_specs) GROUP BY ALL),
l AS (
  SELECT topic, date_trunc('hour', appended_at) AS hour_start, count(*) AS landed
  FROM ({DISTINCT_TOPIC_RECORDS_SQL}) WHERE topic IN (SELECT input_topic FROM metric_specs) GROUP BY ALL)
SELECT coalesce(p.topic, l.topic) AS topic, coalesce(p.hour_start, l.hour_start) AS hour_start,
       coalesce(published, 0) AS published, coalesce(landed, 0) AS landed,
       coalesce(published, 0) - coalesce(landed, 0) AS difference
FROM p FULL OUTER JOIN l ON p.topic = l.topic AND p.hour_start = l.hour_start
"""

UNSUBSCRIBED_TOPIC_AUDIT_SQL = f"""
SELECT topic, count(*) AS records, count(DISTINCT msg_key) AS stations, min(appended_at) AS first_seen,
       max(appended_at) AS last_seen
FROM ({DISTINCT_TOPIC_RECORDS_SQL}) WHERE topic NOT IN (SELECT input_topic FROM metric_specs) GROUP BY topic
"""

INGEST_RATE_PER_SECOND_SQL = f"""
WITH s AS (
  SELECT topic, date_trunc('second', appended_at) AS second, count(*) AS n
  FROM ({DISTINCT_TOPIC_RECORDS_SQL}) GROUP BY ALL)
SELECT topic, CAST(second AS DATE) AS day, sum(n)::BIGINT AS records, max(n) AS peak_records,
       arg_min(second, (-n, second)) AS peak_second
FROM s GROUP BY ALL
"""

DELIVERY_LATENCY_PERCENTILES_SQL = f"""
WITH l AS (
  SELECT topic, (epoch_us(appended_at) - epoch_us(created_at)) / 1e6 AS latency
  FROM ({DISTINCT_TOPIC_RECORDS_SQL}) WHERE created_at >= TIMESTAMP '1970-01-01'),
r AS (SELECT topic, latency, row_number() OVER (PARTITION BY topic ORDER BY latency) AS rk,
             count(*) OVER (PARTITION BY topic) AS n FROM l)
SELECT topic, any_value(n) AS records,
       max(latency) FILTER (WHERE rk = ceil(0.5 * n)) AS p50,
       max(latency) FILTER (WHERE rk = ceil(0.95 * n)) AS p95,
       max(latency) FILTER (WHERE rk = ceil(0.99 * n)) AS p99
FROM r GROUP BY topic
"""
