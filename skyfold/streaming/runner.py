"""Starting and finishing streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Production trigger: results are committed once a second.
COMMIT_INTERVAL = {"processingTime": "1 second"}
# Finite runs: process everything available, in as many batches as the source allows, then stop.
DRAIN = {"availableNow": True}

# Timers need a RocksDB state store, which is not Spark's default.
ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
# Joins of streams with one state store for each partition instead of four, which save only what changed.
JOIN_CONF = ROCKSDB_CONF | {
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Bytes of landed files whose state one partition keeps.
STATE_PARTITION_BYTES = 16 * 1024 * 1024


def state_partitions(spark: SparkSession, *paths: str) -> dict[str, str]:
    """Settings that give a query as many state partitions as its input ``paths`` need, at most the session's.

    Each partition costs a task and several small files in every batch, however
    few rows it holds.  The number stays as it is for the life of the checkpoint.
    """
    key, hadoop, size = "spark.sql.shuffle.partitions", spark.sparkContext._jsc.hadoopConfiguration(), 0
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        size += folder.getFileSystem(hadoop).getContentSummary(folder).getLength()
    needed = max(spark.sparkContext.defaultParallelism, -(-size // STATE_PARTITION_BYTES))
    return {key: str(min(int(spark.conf.get(key)), needed))}


@contextmanager
def query_settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Settings of the queries that start inside; the session has its own again afterwards.

    A query copies the settings when it starts. Those of its state are kept in
    its checkpoint, so a restarted query goes on with the ones it began with.
    """
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint and trigger (by default the one-second commit interval)."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or COMMIT_INTERVAL))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Run a query over all available input and wait for it to stop."""
    query = start(writer, checkpoint, DRAIN, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
