"""Streaming jobs, run over everything landed so far and read back from their sinks.

Each job starts its queries with a fresh checkpoint and output folder under
the session's checkpoint root, drains the available input (``availableNow``),
and returns what its sink holds.  Jobs whose output depends on the order of
batches replay the stored records in arrival order.  In production the same
queries run with the one-second commit trigger of :mod:`skyfold.streaming.runner`.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyfold.plans.mqtt import LANDED_COLUMNS
from skyfold.session import new_work_dir
from skyfold.sources.sinks import batch_writer, path_exists, read_batches, read_table
from skyfold.sources.streams import arrival_slices, mqtt_publishes_stream, topic_records_stream
from skyfold.sources.tables import RECORD_KEY, SensorTables
from skyfold.spec import MetricSpec, load_specs
from skyfold.streaming import lag, monitoring, per_record, pipelines, records, silence, statistics
from skyfold.streaming.runner import DRAIN, query_settings, run_to_end, state_partitions

STATS_COLUMNS = ["metric", "count", "sum", "latest_value", "walking_average"]
# Slices in which stored records are replayed; take more for a larger table, so that a slice suits the cluster.
REPLAY_SLICES = 3


def _setup(spark: SparkSession, root: str, purpose: str, computed_only: bool = True):
    tables = SensorTables(spark, root)
    specs = load_specs(tables.metric_specs(), computed_only=computed_only)
    return tables, specs, new_work_dir(spark, purpose)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _replay(tables: SensorTables, work: str, begin: Callable[[DataFrame], StreamingQuery | list[StreamingQuery]],
            slices: int = REPLAY_SLICES) -> None:
    """Land the stored records slice by slice in arrival order, and run the streams to their end after each.

    They stop between slices and go on from their own checkpoints.
    """
    for part in arrival_slices(tables.topic_records(), slices):
        part.write.mode("append").parquet(f"{work}/landed")
        begun = begin(topic_records_stream(tables.spark, f"{work}/landed"))
        for q in begun if isinstance(begun, list) else [begun]:
            _finish(q)


def _run_statistics(spark: SparkSession, tables: SensorTables, specs: list[MetricSpec], work: str,
                    keys: list[str] | None = None) -> DataFrame:
    _replay(tables, work, lambda landed: statistics.start_statistics(
        landed, specs, f"{work}/updates", f"{work}/checkpoint", DRAIN, keys))
    schema = statistics.STATS_SCHEMA
    if keys and "station" in keys:
        schema = schema.replace("metric string,", "metric string, station string,")
    return statistics.emitted_updates(spark, f"{work}/updates", schema)


def scan_topic_stream(spark: SparkSession, root: str, topic: str = "temperature") -> DataFrame:
    """One topic read as a stream from its earliest record, copies dropped, into a Parquet table."""
    tables = SensorTables(spark, root)
    work = new_work_dir(spark, "scan")
    scan = records.topic_scan(topic_records_stream(spark, tables.path("topic_records")), topic)
    run_to_end(scan.writeStream.format("parquet").option("path", f"{work}/table").outputMode("append"),
               f"{work}/checkpoint")
    return spark.read.schema(scan.schema).parquet(f"{work}/table").select(*records.SCAN_COLUMNS)


def stream_dedupe_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed records without copies, as a stream with a never-expiring seen-record state."""
    tables = SensorTables(spark, root)
    work = new_work_dir(spark, "dedupe")
    stream = records.distinct_stream(topic_records_stream(spark, tables.path("topic_records")))
    run_to_end(stream.writeStream.format("parquet").option("path", f"{work}/table").outputMode("append"),
               f"{work}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{work}/table")


def stream_land_messages(spark: SparkSession, root: str) -> DataFrame:
    """The MQTT bridge as a stream: subscribed publishes landed once each, partitioned by topic."""
    tables, specs, work = _setup(spark, root, "bridge", computed_only=False)
    stream = records.landing_stream(mqtt_publishes_stream(spark, tables.path("mqtt_publishes")), specs)
    run_to_end(stream.writeStream.foreachBatch(records.landing_sink(spark, work)), f"{work}/_checkpoint")
    landed = f"{work}/records"
    schema = ("pub_id bigint, msg_key string, payload binary, qos int, retained boolean, "
              "received_at timestamp_ntz, log_offset bigint, topic string")
    if not path_exists(spark, landed):
        return spark.createDataFrame([], schema).select(*LANDED_COLUMNS)
    return read_table(spark, landed, schema + ", batch_id bigint").select(*LANDED_COLUMNS)


def stream_running_stats(spark: SparkSession, root: str) -> DataFrame:
    """Final state of the streaming fold: one row per computed metric."""
    tables, specs, work = _setup(spark, root, "running-stats")
    updates = _run_statistics(spark, tables, specs, work)
    return statistics.final_state(updates).select(*STATS_COLUMNS)


def stream_updates(spark: SparkSession, root: str) -> DataFrame:
    """Every changed row the streaming fold emitted, with its batch id."""
    tables, specs, work = _setup(spark, root, "updates")
    updates = _run_statistics(spark, tables, specs, work)
    return updates.select("batch_id", *STATS_COLUMNS)


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """The statistics stream, stopped and restarted between batches; it continues and never recounts."""
    tables, specs, work = _setup(spark, root, "resume")
    updates = _run_statistics(spark, tables, specs, work)
    return statistics.final_state(updates).select(*STATS_COLUMNS)


def stream_per_record(spark: SparkSession, root: str) -> DataFrame:
    """One result per accepted reading, each batch going on from the stored totals of the one before."""
    tables, specs, work = _setup(spark, root, "per-record")
    _replay(tables, work, lambda landed: per_record.start_per_record(
        landed, specs, f"{work}/out", f"{work}/checkpoint", DRAIN))
    out = read_batches(spark, f"{work}/out", per_record.OUTPUT_SCHEMA)
    return out.select("metric", "log_partition", "log_offset", "appended_at", "reading", "count", "sum",
                      "walking_average")


def stream_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of decoding outcomes, emitted per micro-batch; the final counts."""
    tables, specs, work = _setup(spark, root, "status-counts", computed_only=False)
    counts = monitoring.status_counts(topic_records_stream(spark, tables.path("topic_records")), specs)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(batch_writer(f"{work}/out")),
               f"{work}/checkpoint")
    out = read_batches(spark, f"{work}/out", "metric string, status string, records bigint")
    return statistics.final_state(out, ["metric", "status"]).select("metric", "status", "records")


def stream_station_latest(spark: SparkSession, root: str) -> DataFrame:
    """Streaming latest reading and cumulative mean per metric and station; the final state."""
    tables, specs, work = _setup(spark, root, "station-latest")
    keys = ["metric", "station"]
    updates = _run_statistics(spark, tables, specs, work, keys)
    return statistics.final_state(updates, keys).select(
        "metric", "station", "count", "sum", "latest_value", "walking_average")


def stream_event_time_windows(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute device-time windows per metric, closed by a watermark; late records dropped."""
    tables, specs, work = _setup(spark, root, "event-windows", computed_only=False)
    _replay(tables, work, lambda landed: records.start_file_sink(
        monitoring.event_time_windows(landed, specs), f"{work}/table", f"{work}/checkpoint", DRAIN))
    return spark.read.parquet(f"{work}/table")


def stream_station_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Device-time session windows per metric and station with a 15-minute gap."""
    tables, specs, work = _setup(spark, root, "sessions", computed_only=False)
    _replay(tables, work, lambda landed: records.start_file_sink(
        monitoring.station_sessions(landed, specs), f"{work}/table", f"{work}/checkpoint", DRAIN))
    return spark.read.parquet(f"{work}/table")


def stream_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts when a station has been silent for over an hour, and when it returns."""
    tables, specs, work = _setup(spark, root, "silence", computed_only=False)
    partitions = state_partitions(spark, tables.path("topic_records"))

    def begin(landed: DataFrame) -> StreamingQuery:
        with query_settings(spark, partitions):
            return silence.start_silence_alerts(landed, specs, f"{work}/alerts", f"{work}/checkpoint", DRAIN)

    _replay(tables, work, begin)
    return spark.read.parquet(f"{work}/alerts")


def stream_result_lag(spark: SparkSession, root: str) -> DataFrame:
    """Each published result with the last record it includes, matched as both arrive.

    Results, their entries and the sensor records are landed slice by slice, entries with their results.
    """
    tables, specs, work = _setup(spark, root, "result-lag")
    records_, results = tables.topic_records(), tables.result_records()
    entries = tables.result_inputs()
    partitions = state_partitions(spark, *map(tables.path, ("topic_records", "result_records", "result_inputs")))
    parts = zip_longest(arrival_slices(records_, REPLAY_SLICES), arrival_slices(results, REPLAY_SLICES))
    for landed, published in parts:
        # A table with fewer slices has nothing more to land.
        landed = records_.limit(0) if landed is None else landed
        published = results.limit(0) if published is None else published
        landed.write.mode("append").parquet(f"{work}/records")
        published.write.mode("append").parquet(f"{work}/results")
        entries.join(published.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi").select(
            *entries.columns).write.mode("append").parquet(f"{work}/entries")
        with query_settings(spark, partitions):
            naming = lag.start_naming(spark, f"{work}/results", f"{work}/entries", specs, work, DRAIN)
        _finish(naming)
        with query_settings(spark, partitions):
            matching = lag.start_matching(spark, f"{work}/records", specs, work, DRAIN)
        _finish(matching)
    return lag.result_lags(spark, work)


def stream_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejects per metric and status for each micro-batch of the quarantine stream, for alerting."""
    tables, specs, work = _setup(spark, root, "reject-counts", computed_only=False)
    layout = pipelines.PipelineLayout(work)
    q = pipelines.start_quarantine(spark, tables.path("topic_records"), specs, layout, DRAIN)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return pipelines.reject_counts(spark, layout).select("batch_id", "metric", "status", "records")


def _metric_pipeline(spark: SparkSession, root: str, metric: str) -> tuple[DataFrame, MetricSpec]:
    tables, specs, work = _setup(spark, root, f"{metric}-pipeline")
    chosen = [s for s in specs if s.metric == metric]
    layout = pipelines.PipelineLayout(work)
    _replay(tables, work, lambda landed: pipelines.start_pipeline(spark, landed, chosen, layout, DRAIN))
    return pipelines.result_topic_records(spark, layout), chosen[0]


def _final_message(spark: SparkSession, root: str, metric: str) -> DataFrame:
    results, spec = _metric_pipeline(spark, root, metric)
    last = pipelines.last_versions(results.where(F.col("metric") == metric))
    return last.select("key", "topic", F.col("reading").alias(spec.field_name), "walking_average", "count",
                       "payload")


def temperature_walking_average(spark: SparkSession, root: str) -> DataFrame:
    """The temperature job, from raw records to its result topic; the final result message."""
    return _final_message(spark, root, "temperature")


def humidity_walking_average(spark: SparkSession, root: str) -> DataFrame:
    """The humidity job, from raw records to its result topic; the final result message."""
    return _final_message(spark, root, "humidity")


def write_result_topic(spark: SparkSession, root: str) -> DataFrame:
    """Read-back of topic walking-average-temp after the temperature stream ends."""
    results, _ = _metric_pipeline(spark, root, "temperature")
    return (results.where(F.col("topic") == "walking-average-temp")
            .select("topic", "key", "payload", "reading", "walking_average", "count"))


def weather_statistics_to_collections(spark: SparkSession, root: str) -> DataFrame:
    """The whole system in one streaming query: each collection's final document."""
    tables, specs, work = _setup(spark, root, "system")
    layout = pipelines.PipelineLayout(work)
    _replay(tables, work, lambda landed: pipelines.start_pipeline(spark, landed, specs, layout, DRAIN))
    docs = pipelines.documents(spark, layout)
    return pipelines.last_versions(docs).select("metric", "collection", "result_topic", "latest_value",
                                                "walking_average", "count")
