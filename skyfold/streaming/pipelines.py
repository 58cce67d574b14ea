"""End-to-end pipelines: landed sensor records to result topics and document collections.

A pipeline runs two queries over the same landed records:

* the statistics query aggregates every computed metric in one streaming
  aggregate (grouped by metric, so metrics never mix) and, for each
  micro-batch, writes the changed versions as keyed JSON result messages to
  their result topics and inserts them as documents into the metric's
  collection of database ``weather-statistics``;
* the quarantine query writes every rejected record with its status and
  original bytes, and a per-batch count of rejects by status.

Both sinks overwrite only their own batch's folder, so a batch that is run
again after a failure replaces its output instead of duplicating it, and both
checkpoints keep progress and state so a restarted pipeline continues.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyfold.functions.decode import REJECTED
from skyfold.functions.encode import result_json, result_message
from skyfold.operators.records import decode_subscribed
from skyfold.sources.sinks import batch_writer, path_exists, read_table
from skyfold.sources.streams import topic_records_stream
from skyfold.sources.tables import RECORD_KEY
from skyfold.spec import DEFAULT_COLLECTION, RESULT_KEY, MetricSpec, lookup
from skyfold.streaming.runner import start
from skyfold.streaming.statistics import statistics_updates

DATABASE = "weather-statistics"


@dataclass(frozen=True)
class PipelineLayout:
    """Where a pipeline keeps its outputs and checkpoints, under one base folder."""
    base: str

    @property
    def topics(self) -> str:
        return f"{self.base}/topics"

    @property
    def documents(self) -> str:
        return f"{self.base}/{DATABASE}"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    @property
    def reject_counts(self) -> str:
        return f"{self.base}/reject_counts"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/_checkpoints/{name}"


def _records(spark: SparkSession, source: str | DataFrame, files_per_trigger: int | None) -> DataFrame:
    """A folder of landed records as a stream, or the stream itself (for example from a message bus)."""
    return source if isinstance(source, DataFrame) else topic_records_stream(spark, source, files_per_trigger)


def _results_sink(specs: list[MetricSpec], layout: PipelineLayout, write_topics=None, write_docs=None):
    field = lookup(specs, "metric", "metric", "field_name")
    topic = lookup(specs, "metric", "metric", "result_topic")
    collection = F.coalesce(lookup(specs, "metric", "metric", "collection"), F.lit(DEFAULT_COLLECTION))
    write_topics = write_topics or batch_writer(layout.topics, ["topic"])
    write_docs = write_docs or batch_writer(layout.documents, ["collection"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        messages = batch.select(
            topic.alias("topic"), F.lit(RESULT_KEY).alias("key"),
            result_message(field, F.col("latest_value"), F.col("walking_average")).alias("payload"),
            "metric", F.col("latest_value").alias("reading"), "walking_average", "count")
        write_topics(messages, batch_id)
        documents = batch.select(
            collection.alias("collection"), "metric", topic.alias("result_topic"),
            result_json(field, F.col("latest_value"), F.col("walking_average")).alias("doc"),
            "latest_value", "walking_average", "count")
        write_docs(documents, batch_id)
        batch.unpersist()
    return sink


def _quarantine_sink(layout: PipelineLayout):
    write_rejects = batch_writer(layout.quarantine, ["metric", "status"])
    write_counts = batch_writer(layout.reject_counts)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_rejects(batch, batch_id)
        write_counts(batch.groupBy("metric", "status").agg(F.count(F.lit(1)).alias("records")).coalesce(1), batch_id)
        batch.unpersist()
    return sink


def rejected_stream(records: DataFrame, specs: list[MetricSpec]) -> DataFrame:
    """Distinct rejected records of a stream, with status and original bytes."""
    rejected = decode_subscribed(records, specs).where(F.col("status").isin(*REJECTED))
    return rejected.select("topic", "log_partition", "log_offset", "metric", "status", "payload", "msg_key",
                           "appended_at").dropDuplicates(RECORD_KEY)


def start_quarantine(spark: SparkSession, source: str, specs: list[MetricSpec], layout: PipelineLayout,
                     trigger: dict | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start only the quarantine query of a pipeline over ``source``."""
    rejects = rejected_stream(topic_records_stream(spark, source, files_per_trigger), specs)
    return start(rejects.writeStream.outputMode("append").foreachBatch(_quarantine_sink(layout)),
                 layout.checkpoint("quarantine"), trigger)


REJECT_COUNTS_SCHEMA = "metric string, status string, records bigint"


def reject_counts(spark: SparkSession, layout: PipelineLayout) -> DataFrame:
    """Rejected records per metric and status for every micro-batch of the quarantine query."""
    if not path_exists(spark, layout.reject_counts):
        return spark.createDataFrame([], REJECT_COUNTS_SCHEMA + ", batch_id bigint")
    return read_table(spark, layout.reject_counts, REJECT_COUNTS_SCHEMA + ", batch_id bigint")


def start_pipeline(spark: SparkSession, source: str | DataFrame, specs: list[MetricSpec], layout: PipelineLayout,
                   trigger: dict | None = None, files_per_trigger: int | None = None,
                   write_topics=None, write_docs=None) -> list[StreamingQuery]:
    """Start the statistics and quarantine queries of a pipeline over ``source``.

    ``source`` is a folder of landed records or a streaming DataFrame with their
    columns.  ``write_topics`` and ``write_docs`` take each micro-batch of result
    messages and of documents with its batch id, which can come again after a
    failure; by default they write Parquet tables.
    """
    computed = [s for s in specs if s.computed]
    stats = statistics_updates(_records(spark, source, files_per_trigger), computed)
    sink = _results_sink(computed, layout, write_topics, write_docs)
    q1 = start(stats.writeStream.outputMode("update").foreachBatch(sink),
               layout.checkpoint("statistics"), trigger)
    rejects = rejected_stream(_records(spark, source, files_per_trigger), computed)
    q2 = start(rejects.writeStream.outputMode("append").foreachBatch(_quarantine_sink(layout)),
               layout.checkpoint("quarantine"), trigger)
    return [q1, q2]


def run_pipeline(spark: SparkSession, source: str, specs: list[MetricSpec], layout: PipelineLayout,
                 files_per_trigger: int | None = None) -> None:
    """Run a pipeline over everything landed so far, then stop."""
    for q in start_pipeline(spark, source, specs, layout, {"availableNow": True}, files_per_trigger):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


RESULT_SCHEMA = ("topic string, key string, payload binary, metric string, reading double, "
                 "walking_average double, count bigint, batch_id bigint")
DOCUMENT_SCHEMA = ("collection string, metric string, result_topic string, doc string, latest_value double, "
                   "walking_average double, count bigint, batch_id bigint")


def result_topic_records(spark: SparkSession, layout: PipelineLayout) -> DataFrame:
    """Every result message the pipeline appended, with its topic and batch id."""
    if not path_exists(spark, layout.topics):
        return spark.createDataFrame([], RESULT_SCHEMA)
    return read_table(spark, layout.topics, RESULT_SCHEMA)


def documents(spark: SparkSession, layout: PipelineLayout) -> DataFrame:
    """Every document inserted, with its collection and batch id."""
    if not path_exists(spark, layout.documents):
        return spark.createDataFrame([], DOCUMENT_SCHEMA)
    return read_table(spark, layout.documents, DOCUMENT_SCHEMA)


def last_versions(df: DataFrame, key: str = "metric") -> DataFrame:
    """The last version per key: versions of one key have rising counts."""
    cols = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("count")).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])
