"""The MQTT side: landing publishes as topic records, and broker traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators.sequence import with_position
from skyfold.session import materialize, new_work_dir
from skyfold.sources.sinks import path_exists, read_table
from skyfold.sources.tables import SensorTables
from skyfold.spec import input_topics, load_specs

LANDED_SCHEMA = ("pub_id bigint, topic string, msg_key string, log_offset bigint, payload binary, qos int, "
                 "retained boolean, received_at timestamp_ntz")
LANDED_COLUMNS = ["pub_id", "topic", "msg_key", "log_offset", "payload", "qos", "retained", "received_at"]


def subscribed_publishes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct publishes (by pub_id) on subscribed topics, matched exactly."""
    tables = SensorTables(spark, root)
    topics = input_topics(load_specs(tables.metric_specs()))
    return (tables.mqtt_publishes().where(F.col("mqtt_topic").isin(topics))
            .distinct())


def land(publishes: DataFrame) -> DataFrame:
    """Publishes as topic records: same topic name, the MQTT topic as key, bytes untouched.

    Offsets number each topic's records from 0 in (received_at, pub_id) order,
    with a blocked scan so a busy topic is not numbered by one task.
    """
    landed = publishes.select("pub_id", F.col("mqtt_topic").alias("topic"), F.col("mqtt_topic").alias("msg_key"),
                              "payload", "qos", "retained", "received_at")
    numbered = with_position(landed, ["topic"], ["received_at", "pub_id"], name="_pos", time_col="received_at")
    return numbered.withColumn("log_offset", F.col("_pos") - 1).select(*LANDED_COLUMNS)


def land_sensor_messages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Bridge job: land subscribed publishes as topic records, written partitioned by topic.

    Publishes that ``path`` already holds stay as they are, so a rerun lands no
    record twice; new ones get the offsets after the topic's last.
    """
    target = path or new_work_dir(spark, "landed")
    publishes, offset = subscribed_publishes(spark, root), F.col("log_offset")
    if path_exists(spark, target):
        held = read_table(spark, target, LANDED_SCHEMA)
        publishes = publishes.join(held.select("pub_id"), on="pub_id", how="left_anti")
        # One row per subscribed topic.
        for topic, last in held.groupBy("topic").agg(F.max("log_offset")).collect():
            offset = F.when(F.col("topic") == topic, F.col("log_offset") + last + 1).otherwise(offset)
    landed = land(materialize(publishes)).withColumn("log_offset", offset)
    landed.hint("rebalance", "topic").write.mode("append").partitionBy("topic").parquet(target)
    return read_table(spark, target, LANDED_SCHEMA).select(*LANDED_COLUMNS)


def mqtt_publish_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages, redeliveries, retained and empty messages, clients per topic and QoS."""
    publishes = SensorTables(spark, root).mqtt_publishes()
    empty = F.col("payload").isNull() | (F.length("payload") == 0)
    # Redelivered copies are equal in every column; only whether a payload is empty crosses the shuffle.
    per_message = (publishes.groupBy("pub_id", "mqtt_topic", "qos", "retained", "client_id", empty.alias("empty"))
                   .agg(F.count(F.lit(1)).alias("rows")))
    return (per_message.groupBy("mqtt_topic", "qos")
            .agg(F.count(F.lit(1)).alias("messages"),
                 (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("redelivered_copies"),
                 F.count_if(F.col("retained")).alias("retained"),
                 F.count_if(F.col("empty")).alias("empty_payloads"),
                 F.count_distinct("client_id").alias("clients")))


def retained_state_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """The retained message a new subscriber of each topic would receive."""
    publishes = SensorTables(spark, root).mqtt_publishes().where(F.col("retained"))
    last = (publishes.distinct().groupBy("mqtt_topic")
            .agg(F.max_by(F.struct("pub_id", "client_id", "payload", "received_at"),
                          F.struct("received_at", "pub_id")).alias("_m")))
    return (last.where(F.col("_m.payload").isNotNull() & (F.length("_m.payload") > 0))
            .select("mqtt_topic", "_m.pub_id", "_m.client_id", "_m.payload", "_m.received_at"))


# DuckDB statements of what the jobs above return, used by the tests.

LAND_SENSOR_MESSAGES_SQL = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pub_id) AS rn FROM mqtt_publishes) WHERE rn = 1)
SELECT pub_id, mqtt_topic AS topic, mqtt_topic AS msg_key,
       row_number() OVER (PARTITION BY mqtt_topic ORDER BY received_at, pub_id) - 1 AS log_offset,
       payload, qos, retained, received_at
FROM p WHERE mqtt_topic IN (SELECT input_topic FROM metric_specs)
"""

MQTT_PUBLISH_SUMMARY_SQL = """
WITH m AS (
  SELECT pub_id, count(*) AS copies, any_value(mqtt_topic) AS mqtt_topic, any_value(qos) AS qos,
         bool_or(retained) AS retained, bool_or(payload IS NULL OR octet_length(payload) = 0) AS empty,
         any_value(client_id) AS client_id
  FROM mqtt_publishes GROUP BY pub_id)
SELECT mqtt_topic, qos, count(*) AS messages, (sum(copies) - count(*))::BIGINT AS redelivered_copies,
       count(*) FILTER (WHERE retained) AS retained, count(*) FILTER (WHERE empty) AS empty_payloads,
       count(DISTINCT client_id) AS clients
FROM m GROUP BY ALL
"""

RETAINED_STATE_PER_TOPIC_SQL = """
WITH m AS (SELECT DISTINCT pub_id, client_id, mqtt_topic, payload, received_at FROM mqtt_publishes WHERE retained),
last AS (SELECT *, row_number() OVER (PARTITION BY mqtt_topic ORDER BY received_at DESC, pub_id DESC) AS rn FROM m)
SELECT mqtt_topic, pub_id, client_id, payload, received_at FROM last
WHERE rn = 1 AND payload IS NOT NULL AND octet_length(payload) > 0
"""
