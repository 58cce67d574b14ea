"""Explicit schemas and readers for the sensor tables.

Schemas are declared, never inferred: a stream must know its schema before
the first file arrives, and a batch read should not pay for inference.
Timestamps carry no zone; they hold UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

TOPIC_RECORDS_SCHEMA = StructType([
    StructField("record_id", LongType()),
    StructField("topic", StringType()),
    StructField("log_partition", IntegerType()),
    StructField("log_offset", LongType()),
    StructField("msg_key", StringType()),
    StructField("payload", BinaryType()),
    StructField("created_at", TimestampNTZType()),
    StructField("appended_at", TimestampNTZType()),
])

MQTT_PUBLISHES_SCHEMA = StructType([
    StructField("pub_id", LongType()),
    StructField("client_id", StringType()),
    StructField("mqtt_topic", StringType()),
    StructField("qos", IntegerType()),
    StructField("retained", BooleanType()),
    StructField("packet_id", IntegerType()),
    StructField("payload", BinaryType()),
    StructField("received_at", TimestampNTZType()),
])

RESULT_RECORDS_SCHEMA = StructType([
    StructField("record_id", LongType()),
    StructField("topic", StringType()),
    StructField("log_partition", IntegerType()),
    StructField("log_offset", LongType()),
    StructField("msg_key", StringType()),
    StructField("payload", BinaryType()),
    StructField("appended_at", TimestampNTZType()),
])

RESULT_INPUTS_SCHEMA = StructType([
    StructField("entry_id", LongType()),
    StructField("topic", StringType()),
    StructField("log_partition", IntegerType()),
    StructField("log_offset", LongType()),
    StructField("input_topic", StringType()),
    StructField("input_partition", IntegerType()),
    StructField("input_offset", LongType()),
])

METRIC_SPECS_SCHEMA = StructType([
    StructField("metric", StringType()),
    StructField("field_name", StringType()),
    StructField("input_topic", StringType()),
    StructField("result_topic", StringType()),
    StructField("collection", StringType()),
    StructField("low_value", DoubleType()),
    StructField("high_value", DoubleType()),
    StructField("unit", StringType()),
])

# Columns that identify one landed record; copies from at-least-once landing repeat them.
RECORD_KEY = ["topic", "log_partition", "log_offset"]
# Arrival order across partitions of one topic.
ARRIVAL_ORDER = ["appended_at", "log_partition", "log_offset"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_topic_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOPIC_RECORDS_SCHEMA).parquet(path)


def read_mqtt_publishes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MQTT_PUBLISHES_SCHEMA).parquet(path)


def read_result_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESULT_RECORDS_SCHEMA).parquet(path)


def read_metric_specs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METRIC_SPECS_SCHEMA).parquet(path)


class SensorTables:
    """The tables of one deployment, found as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def topic_records(self) -> DataFrame:
        return read_topic_records(self.spark, self.path("topic_records"))

    def mqtt_publishes(self) -> DataFrame:
        return read_mqtt_publishes(self.spark, self.path("mqtt_publishes"))

    def result_records(self) -> DataFrame:
        return read_result_records(self.spark, self.path("result_records"))

    def result_inputs(self) -> DataFrame:
        return self.spark.read.schema(RESULT_INPUTS_SCHEMA).parquet(self.path("result_inputs"))

    def metric_specs(self) -> DataFrame:
        return read_metric_specs(self.spark, self.path("metric_specs"))
