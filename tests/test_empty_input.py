"""Every job over empty tables: it must finish, and give no rows (a global aggregate gives one)."""

import inspect

import pytest
from pyspark.sql import functions as F

from skyfold.plans import ( statistics,
                           streams)
from skyfold.sources.tables import (METRIC_SPECS_SCHEMA, MQTT_PUBLISHES_SCHEMA, RESULT_INPUTS_SCHEMA, RESULT_RECORDS_SCHEMA,
                                    TOPIC_RECORDS_SCHEMA)
ONE_ROW = {"humidity_on_temperature_regression"}


@pytest.fixture(scope="module")
def empty_root(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    # The specs stay; every data table keeps its schema and loses its rows.
    spark.read.schema(METRIC_SPECS_SCHEMA).parquet(f"{odd}/metric_specs.parquet").write.parquet(
        f"{root}/metric_specs.parquet")
    for name, schema in (("topic_records", TOPIC_RECORDS_SCHEMA), ("mqtt_publishes", MQTT_PUBLISHES_SCHEMA),
                         ("result_records", RESULT_RECORDS_SCHEMA), ("result_inputs", RESULT_INPUTS_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_wholly_rejected_input_gives_no_statistics(spark, odd, tmp_path):
    root = str(tmp_path)
    spark.read.parquet(f"{odd}/metric_specs.parquet").write.parquet(f"{root}/metric_specs.parquet")
    # Made-up records whose payloads are all invalid JSON.
    records = spark.read.schema(TOPIC_RECORDS_SCHEMA).parquet(f"{odd}/topic_records.parquet").limit(50)
    records.withColumn("payload", F.lit(bytearray(b"{not json"))).write.parquet(f"{root}/topic_records.parquet")
    assert statistics.latest_and_average(spark, root).collect() == []
    assert streams.stream_running_stats(spark, root).collect() == []
