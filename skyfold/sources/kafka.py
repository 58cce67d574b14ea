"""The message bus as a source and a sink (Kafka).

Landed records and result messages are Kafka records in production.  The
Kafka connector is not part of every Spark installation; these functions
only build the reader and writer, and map Kafka's row shape to and from the
tables the jobs use, so the same decoding and statistics run unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from skyfold.functions.timeutil import utc_wall_clock

# The columns a Kafka source produces.
KAFKA_SOURCE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Kafka timestamp types: the producer's create time, or the broker's append time.
CREATE_TIME = 0
LOG_APPEND_TIME = 1


def from_kafka(records: DataFrame) -> DataFrame:
    """Kafka rows as topic records.

    A Kafka record carries one timestamp: with create time it is the device
    time (``created_at``), with log-append time the broker time
    (``appended_at``); the other column takes the same value.
    """
    ts = utc_wall_clock(F.col("timestamp"))
    return records.select(
        F.lit(None).cast("long").alias("record_id"),
        "topic",
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
        ts.alias("created_at"),
        ts.alias("appended_at"),
    )


def kafka_records_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                         starting_offsets: str = "earliest") -> DataFrame:
    """Subscribed topics read as a stream of topic records, from the earliest offsets without saved progress."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting_offsets)
           .load())
    return from_kafka(raw)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Result messages (``topic``, ``key``, ``payload``) in the shape a Kafka sink writes."""
    return messages.select("topic", F.col("key").cast("binary").alias("key"), F.col("payload").alias("value"))
