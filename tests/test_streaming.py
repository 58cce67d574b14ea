"""Streams over arrival-ordered files, with restarts and an injected failure."""

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyfold.plans import statistics, streams
from skyfold.sources.sinks import batch_writer
from skyfold.sources.streams import topic_records_stream
from skyfold.sources.tables import SensorTables
from skyfold.spec import load_specs
from skyfold.streaming import monitoring, per_record, pipelines
from skyfold.streaming import statistics as stream_stats
from skyfold.streaming.runner import DRAIN
from tests import brute_force as bf
from tests.compare import assert_same_rows


def split_by_arrival(spark, table_path, out_dir, parts, order=("appended_at", "log_partition", "log_offset")):
    """Write a table as ``parts`` files in arrival order, oldest first, with rising modification times."""
    df = spark.read.parquet(table_path)
    tagged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    os.makedirs(out_dir, exist_ok=True)
    staging = out_dir.rstrip("/") + "-staging"
    for p in range(1, parts + 1):
        folder = f"{staging}/{p}"
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(folder)
        (name,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        target = f"{out_dir}/part-{p:03d}.parquet"
        os.replace(f"{folder}/{name}", target)
        os.utime(target, (time.time() + p, time.time() + p))
    return out_dir


@pytest.fixture(scope="module")
def landed(spark, odd, tmp_path_factory):
    return split_by_arrival(spark, f"{odd}/topic_records.parquet", str(tmp_path_factory.mktemp("landed")), 5)


@pytest.fixture(scope="module")
def specs(spark, odd):
    return load_specs(SensorTables(spark, odd).metric_specs(), computed_only=True)


def _drain(query):
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def test_stream_equals_batch_across_restarts(spark, odd, landed, specs, tmp_dir):
    for _ in range(3):  # one file per batch; the second and third runs resume and find nothing new
        _drain(stream_stats.start_statistics(topic_records_stream(spark, landed, 2), specs, tmp_dir + "/out",
                                             tmp_dir + "/cp", DRAIN))
    updates = stream_stats.emitted_updates(spark, tmp_dir + "/out")
    assert updates.select("batch_id").distinct().count() == 3
    final = stream_stats.final_state(updates).select("metric", "count", "sum", "latest_value", "walking_average")
    assert_same_rows(final, bf.latest_and_average(odd))
    # Every emitted row is a version of the backfill, and counts rise with the batch id.
    running = bf.running_average(odd)
    for r in updates.collect():
        match = running[(running["metric"] == r.metric) & (running["count"] == r["count"])]
        assert len(match) == 1 and match["reading"].iloc[0] == r.latest_value


def test_failure_after_write_is_not_counted_twice(spark, odd, landed, specs, tmp_dir):
    out = tmp_dir + "/out"
    write = batch_writer(out)
    state = {"failed": False}

    def failing_sink(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("injected failure after the batch was written")

    def run():
        updates = stream_stats.statistics_updates(topic_records_stream(spark, landed, 1), specs)
        q = (updates.writeStream.outputMode("update").foreachBatch(failing_sink)
             .option("checkpointLocation", tmp_dir + "/cp").trigger(availableNow=True).start())
        q.awaitTermination()

    with pytest.raises(Exception):
        run()
    run()
    updates = stream_stats.emitted_updates(spark, out)
    per_batch = updates.groupBy("batch_id", "metric").count().where("count > 1").count()
    assert per_batch == 0
    final = stream_stats.final_state(updates).select("metric", "count", "sum", "latest_value", "walking_average")
    assert_same_rows(final, bf.latest_and_average(odd))


def test_per_record_stream_equals_backfill(spark, odd, landed, specs, tmp_dir):
    for _ in range(2):
        _drain(per_record.start_per_record(topic_records_stream(spark, landed, 2), specs, tmp_dir + "/out",
                                           tmp_dir + "/cp", DRAIN))
    got = spark.read.parquet(tmp_dir + "/out").drop("batch_id")
    assert_same_rows(got, bf.running_average(odd))


def test_status_counts_and_station_stream(spark, odd, landed, tmp_dir):
    all_specs = load_specs(SensorTables(spark, odd).metric_specs())
    counts = monitoring.status_counts(topic_records_stream(spark, landed, 1), all_specs)
    _drain(counts.writeStream.outputMode("update").foreachBatch(batch_writer(tmp_dir + "/counts"))
           .option("checkpointLocation", tmp_dir + "/cp1").trigger(availableNow=True).start())
    got = stream_stats.final_state(spark.read.parquet(tmp_dir + "/counts"), ["metric", "status"])
    exp = bf.decoded(odd).groupby(["metric", "status"]).size().rename("records").reset_index()
    assert_same_rows(got.select("metric", "status", "records"), exp)


def test_pipeline_takes_any_source_and_sink(spark, odd, landed, specs, tmp_dir):
    messages, documents = {}, {}
    for query in pipelines.start_pipeline(
            spark, topic_records_stream(spark, landed, 2), specs, pipelines.PipelineLayout(tmp_dir),
            {"availableNow": True}, write_topics=lambda batch, i: messages.update({i: batch.collect()}),
            write_docs=lambda batch, i: documents.update({i: batch.collect()})):
        _drain(query)
    assert len(messages) > 1 and messages.keys() == documents.keys()
    for sent, number in ((messages, "reading"), (documents, "latest_value")):
        last = {r["metric"]: (r["count"], r[number]) for i in sorted(sent) for r in sent[i]}
        assert last == {r.metric: (r.count, r.latest_value) for r in bf.latest_and_average(odd).itertuples(name="R")}


def test_pipeline_routes_results(spark, odd, landed, specs, tmp_dir):
    layout = pipelines.PipelineLayout(tmp_dir)
    pipelines.run_pipeline(spark, landed, specs, layout, files_per_trigger=2)
    pipelines.run_pipeline(spark, landed, specs, layout, files_per_trigger=2)
    docs = pipelines.last_versions(pipelines.documents(spark, layout))
    exp = bf.latest_and_average(odd)
    got = {r.metric: r for r in docs.collect()}
    for r in exp.itertuples():
        assert got[r.metric]["count"] == r.count and got[r.metric].latest_value == r.latest_value
    by_spec = {s.metric: s for s in specs}
    for m, r in got.items():
        assert r.collection == by_spec[m].destination and r.result_topic == by_spec[m].result_topic
    rejects = spark.read.option("basePath", layout.quarantine).parquet(layout.quarantine)
    d = bf.decoded(odd, True)
    assert rejects.count() == d["status"].isin(bf.REJECTED).sum()
    topics = pipelines.result_topic_records(spark, layout)
    versions = topics.groupBy("topic", F.col("count").alias("version")).agg(F.count(F.lit(1)).alias("n"))
    assert versions.where("n > 1").count() == 0


def test_batch_history_matches_stream(spark, odd):
    backfill = statistics.running_average(spark, odd).where("metric = 'temperature'").count()
    assert backfill == (bf.accepted(odd, True)["metric"] == "temperature").sum()


def _write_batch(spark, folder, name, rows):
    from skyfold.sources.tables import TOPIC_RECORDS_SCHEMA
    staging = f"{folder}-staging/{name}"
    spark.createDataFrame(rows, TOPIC_RECORDS_SCHEMA).coalesce(1).write.parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.replace(f"{staging}/{part}", f"{folder}/{name}.parquet")


def test_hand_computed_sequence_with_restarts(spark, odd, tmp_dir):
    import datetime as dt
    specs = load_specs(SensorTables(spark, odd).metric_specs(), computed_only=True)
    src = tmp_dir + "/src"
    os.makedirs(src)
    t0 = dt.datetime(2026, 3, 5, 8, 0)

    def rec(offset, metric, seq, value, key):
        t = t0 + dt.timedelta(seconds=seq * 10 + (0 if metric == "temperature" else 5))
        return (offset, metric, 0, seq, key, f'{{"{metric}": {value}}}'.encode(), t, t)

    # Made-up readings in three batches.  Keys differ but share one average; the second batch's humidity
    # reading is null, so humidity is idle there and emits nothing.
    batches = [[rec(0, "temperature", 0, 10.0, "a"), rec(1, "temperature", 1, 20.0, "b"),
                rec(2, "humidity", 0, 40.0, "a")],
               [rec(3, "temperature", 2, -6.0, "c"), rec(4, "humidity", 9, "null", "a")],
               [rec(5, "temperature", 3, 0.0, "a"), rec(6, "humidity", 1, 80.0, "b")]]
    expected_updates = {0: {("temperature", 2, 30.0, 20.0, 15.0), ("humidity", 1, 40.0, 40.0, 40.0)},
                        1: {("temperature", 3, 24.0, -6.0, 8.0)},
                        2: {("temperature", 4, 24.0, 0.0, 6.0), ("humidity", 2, 120.0, 80.0, 60.0)}}
    seen = {}
    for n, rows in enumerate(batches):
        _write_batch(spark, src, f"b{n}", rows)
        # A new run on the same checkpoint for every batch: a stop and restart between batches.
        _drain(stream_stats.start_statistics(topic_records_stream(spark, src), specs, tmp_dir + "/out",
                                             tmp_dir + "/cp", DRAIN))
        _drain(per_record.start_per_record(topic_records_stream(spark, src), specs, tmp_dir + "/pr",
                                           tmp_dir + "/cp-pr", DRAIN))
    updates = stream_stats.emitted_updates(spark, tmp_dir + "/out").collect()
    for r in updates:
        seen.setdefault(r.batch_id, set()).add((r.metric, r["count"], r["sum"], r.latest_value, r.walking_average))
    assert seen == expected_updates
    rows = sorted((r.metric, r["count"], r["sum"], r.walking_average)
                  for r in spark.read.parquet(tmp_dir + "/pr").collect())
    assert rows == [("humidity", 1, 40.0, 40.0), ("humidity", 2, 120.0, 60.0),
                    ("temperature", 1, 10.0, 10.0), ("temperature", 2, 30.0, 15.0),
                    ("temperature", 3, 24.0, 8.0), ("temperature", 4, 24.0, 6.0)]


def test_stream_reject_counts(spark, odd):
    got = streams.stream_reject_counts(spark, odd).toPandas()
    d = bf.decoded(odd)
    exp = d[d["status"].isin(bf.REJECTED)].groupby(["metric", "status"]).size()
    totals = got.groupby(["metric", "status"])["records"].sum()
    assert totals.sort_index().to_dict() == exp.sort_index().to_dict()


def test_replayed_streams_run_in_several_batches(spark, odd):
    columns = ["metric", "count", "sum", "latest_value", "walking_average"]
    updates = streams.stream_updates(spark, odd)
    assert updates.select("batch_id").distinct().count() > 1
    assert_same_rows(stream_stats.final_state(updates).select(*columns), bf.latest_and_average(odd))
    assert_same_rows(streams.resume_after_stop(spark, odd), bf.latest_and_average(odd))
    assert_same_rows(streams.stream_per_record(spark, odd), bf.running_average(odd))


def test_stream_land_messages(spark, odd):
    got = streams.stream_land_messages(spark, odd).toPandas()
    pubs = bf.table(odd, "mqtt_publishes")
    pubs = pubs[pubs["mqtt_topic"].isin(list(bf.specs(odd)["input_topic"]))].drop_duplicates("pub_id")
    assert sorted(got["pub_id"]) == sorted(pubs["pub_id"])
    for _, g in got.groupby("topic"):
        assert list(g.sort_values(["received_at", "pub_id"])["log_offset"]) == list(range(len(g)))
