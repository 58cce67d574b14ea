"""The walking average as a streaming query.

Landed records are decoded strictly, copies are removed with a seen-record
state (never expired, since a copy can land at any time), and the fold is a
streaming aggregate whose state lives in the checkpoint.  In ``update`` mode
each micro-batch emits the changed rows only: a metric without accepted
readings in the batch emits nothing.  Because "latest" is chosen by arrival
order and not by processing order, the final state does not depend on where
batches begin and end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyfold.functions.decode import ACCEPTED
from skyfold.operators.records import decode_subscribed
from skyfold.operators.stats import fold_columns, walking_average
from skyfold.sources.sinks import batch_writer, read_batches
from skyfold.sources.tables import RECORD_KEY
from skyfold.spec import MetricSpec
from skyfold.streaming.runner import start

STATS_SCHEMA = "metric string, count bigint, sum double, latest_value double, walking_average double"
READING_COLUMNS = ["topic", "log_partition", "log_offset", "msg_key", "appended_at", "metric", "reading"]


def accepted_stream(records: DataFrame, specs: list[MetricSpec]) -> DataFrame:
    """Distinct accepted readings of a stream of landed records."""
    decoded = decode_subscribed(records, specs).where(F.col("status").isin(*ACCEPTED)).select(*READING_COLUMNS)
    return decoded.dropDuplicates(RECORD_KEY)


def statistics_updates(records: DataFrame, specs: list[MetricSpec], keys: list[str] | None = None) -> DataFrame:
    """Streaming count, sum, latest value and walking average per group."""
    keys = keys or ["metric"]
    readings = accepted_stream(records, specs)
    if "station" in keys:
        readings = readings.withColumnRenamed("msg_key", "station")
    agg = readings.groupBy(*keys).agg(*fold_columns())
    return agg.select(*keys, "count", "sum", "latest_value", walking_average())


def start_statistics(records: DataFrame, specs: list[MetricSpec], out: str, checkpoint: str,
                     trigger: dict | None = None, keys: list[str] | None = None) -> StreamingQuery:
    """Start the statistics stream; every micro-batch's changed rows go to ``out`` under its batch id."""
    updates = statistics_updates(records, specs, keys)
    writer = updates.writeStream.outputMode("update").foreachBatch(batch_writer(out))
    return start(writer, checkpoint, trigger)


def emitted_updates(spark: SparkSession, out: str, schema: str = STATS_SCHEMA) -> DataFrame:
    """Every row the statistics stream emitted, with its batch id."""
    return read_batches(spark, out, schema)


def final_state(updates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The last emitted version of each group: the current statistics."""
    keys = keys or ["metric"]
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
