"""Sink-side jobs: result topics to routed, schemaless documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.documents import OK, document_columns
from skyfold.functions.timeutil import floor_time, seconds_between
from skyfold.operators.records import distinct_records
from skyfold.operators.stats import arrival_key
from skyfold.session import materialize, new_work_dir, written
from skyfold.sources.sinks import insert_new, read_table, upsert_by_key, write_partitions
from skyfold.sources.tables import RECORD_KEY, SensorTables
from skyfold.spec import DEFAULT_COLLECTION, MetricSpec, load_specs, lookup

# The database documents are written to.
DATABASE = "weather-statistics"
# The two result topics the document sink subscribes to by default.
SINK_TOPICS = ["walking-average-temp", "walking-average-humid"]
DOCUMENT_COLUMNS = ["collection", "topic", "log_partition", "log_offset", "msg_key", "doc", "reading",
                    "walking_average"]


def collection_of(specs: list[MetricSpec], topic: str = "topic") -> F.Column:
    """Destination collection: the topic's override, else the default ``stats``."""
    return F.coalesce(lookup(specs, topic, "result_topic", "collection"), F.lit(DEFAULT_COLLECTION))


def _parsed_results(spark: SparkSession, root: str) -> tuple[DataFrame, list[MetricSpec]]:
    tables = SensorTables(spark, root)
    specs = load_specs(tables.metric_specs())
    records = distinct_records(tables.result_records())
    field = lookup(specs, "topic", "result_topic", "field_name")
    return document_columns(records, field), specs


def parse_documents(spark: SparkSession, root: str) -> DataFrame:
    """Result payloads as documents: status, sorted member names, and the two numbers."""
    docs, _ = _parsed_results(spark, root)
    return docs.select("topic", "log_partition", "log_offset", "status", "members", "reading", "walking_average")


def route_collections(spark: SparkSession, root: str) -> DataFrame:
    """Destination collection of every result topic, with the records routed there."""
    tables = SensorTables(spark, root)
    specs = load_specs(tables.metric_specs())
    per_topic = (distinct_records(tables.result_records().select(*RECORD_KEY))
                 .groupBy("topic").agg(F.count(F.lit(1)).alias("records")))
    override = lookup(specs, "topic", "result_topic", "collection")
    return per_topic.select("topic", F.coalesce(override, F.lit(DEFAULT_COLLECTION)).alias("collection"),
                            "records", override.isNotNull().alias("overridden"))


def union_result_topics(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    """One sink input from the result topics, every row kept with its topic."""
    records = SensorTables(spark, root).result_records()
    return records.where(F.col("topic").isin(topics or SINK_TOPICS)).select("record_id", "topic", "log_partition", "log_offset", "msg_key", "payload", "appended_at")


def routed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Parsable result records as documents, each with its destination collection."""
    docs, specs = _parsed_results(spark, root)
    return (docs.where(F.col("status") == F.lit(OK))
            .withColumn("collection", collection_of(specs)).select(*DOCUMENT_COLUMNS))


def result_document_sink(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Documents inserted into their collections of database ``weather-statistics``.

    The database is a table partitioned by collection.  Documents are keyed by
    their record (topic, partition, offset): a document already stored is never
    replaced, and a rerun over the same records inserts nothing new.
    """
    target = path or f"{new_work_dir(spark, DATABASE)}/documents"
    back = insert_new(routed_documents(spark, root), target, RECORD_KEY, ["collection"])
    return back.select(*DOCUMENT_COLUMNS)


def write_documents(spark: SparkSession, root: str, path: str | None = None,
                    batch_offsets: int = 1_000_000) -> DataFrame:
    """Persist routed documents in batches of consecutive offsets, partitioned by collection and batch.

    Batches are ranges of ``batch_offsets`` offsets.  Each batch overwrites only
    its own (collection, batch_id) partitions, so writing a batch again, as a
    retry would, replaces its rows instead of duplicating them; the first batch
    is written twice here to show it.
    """
    target = path or new_work_dir(spark, "documents")
    docs = routed_documents(spark, root).withColumn(
        "batch_id", F.floor(F.col("log_offset") / F.lit(batch_offsets)).cast("long"))
    write_partitions(docs, target, ["collection", "batch_id"])
    first = docs.where(F.col("batch_id") == docs.agg(F.min("batch_id")).first()[0])
    # Read back only after the last write: a listing taken earlier would name replaced files.
    back = write_partitions(first, target, ["collection", "batch_id"])
    return back.select(
        "collection", "batch_id", "topic", "log_partition", "log_offset", "msg_key", "doc", "reading",
        "walking_average")


def upsert_result_documents(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Documents upserted by a deterministic id, ``topic/partition/offset``.

    Every row of the result records is written, copies included; the upsert
    keeps one document per id, and writing the same input twice changes nothing.
    """
    target = path or f"{new_work_dir(spark, DATABASE)}/documents_by_id"
    tables = SensorTables(spark, root)
    specs = load_specs(tables.metric_specs())
    field = lookup(specs, "topic", "result_topic", "field_name")
    every_row = document_columns(tables.result_records(), field).where(F.col("status") == F.lit(OK))
    rows = materialize(every_row.select(
        F.concat_ws("/", "topic", F.col("log_partition").cast("string"), F.col("log_offset").cast("string"))
        .alias("doc_id"), collection_of(specs).alias("collection"), "reading", "walking_average"))
    upsert_by_key(spark, rows, target, ["doc_id"])
    final = upsert_by_key(spark, rows, target, ["doc_id"])
    return final.select("doc_id", "collection", "reading", "walking_average")


def result_latest_per_collection(spark: SparkSession, root: str) -> DataFrame:
    """The most recent parsable result document routed to each collection."""
    docs, specs = _parsed_results(spark, root)
    routed = (docs.where((F.col("status") == F.lit(OK)) & F.col("walking_average").isNotNull())
              .withColumn("collection", collection_of(specs)))
    order = F.struct("appended_at", "topic", "log_partition", "log_offset")
    latest = routed.groupBy("collection").agg(
        F.max_by(F.struct("topic", "reading", "walking_average", "appended_at"), order).alias("_r"))
    return latest.select("collection", "_r.topic", "_r.reading", "_r.walking_average", "_r.appended_at")


def compact_documents(docs: DataFrame, keep_days: int = 7) -> DataFrame:
    """Documents of the last ``keep_days`` days of each collection, and of earlier ones the last per topic and hour.

    Age counts from the collection's newest document.  Earlier documents
    without an average are not kept.  Compacting the result changes nothing.
    """
    newest = written(docs.groupBy("collection").agg(F.max("appended_at").alias("_newest")), "newest-documents")
    aged = docs.join(newest, "collection")
    old = seconds_between("appended_at", "_newest") > F.lit(keep_days * 86_400)
    last = (aged.where(old & F.col("walking_average").isNotNull())
            .groupBy("collection", "topic", floor_time("appended_at", "hour"))
            .agg(F.max_by(F.struct(*docs.columns), arrival_key()).alias("_d")).select("_d.*"))
    return aged.where(~old).select(*docs.columns).unionByName(last)


def compact_result_collections(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Retention: thin each collection's old documents to the last per hour.

    The compacted collections are written to a folder of their own, which takes
    the place of the old one only when it is complete, so a run that fails loses nothing.
    """
    target = path or f"{new_work_dir(spark, DATABASE)}/compacted"
    docs, specs = _parsed_results(spark, root)
    docs = materialize(docs.where(F.col("status") == F.lit(OK)).withColumn("collection", collection_of(specs))
                       .select(*DOCUMENT_COLUMNS, "appended_at"))
    kept = compact_documents(docs)
    kept.hint("rebalance", "collection").write.mode("overwrite").partitionBy("collection").parquet(target)
    return read_table(spark, target, kept.schema).select(
        "collection", *RECORD_KEY, "appended_at", "reading", "walking_average")


# DuckDB statements of what the jobs above return, used by the tests.

ROUTE_COLLECTIONS_SQL = """
WITH t AS (SELECT topic, count(DISTINCT (log_partition, log_offset)) AS records FROM result_records GROUP BY topic)
SELECT t.topic, coalesce(s.collection, 'stats') AS collection, t.records, s.collection IS NOT NULL AS overridden
FROM t LEFT JOIN metric_specs s ON s.result_topic = t.topic
"""

UNION_RESULT_TOPICS_SQL = """
SELECT record_id, topic, log_partition, log_offset, msg_key, payload, appended_at FROM result_records
WHERE topic = 'walking-average-temp'
UNION ALL
SELECT record_id, topic, log_partition, log_offset, msg_key, payload, appended_at FROM result_records
WHERE topic = 'walking-average-humid'
"""
