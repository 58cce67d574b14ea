"""Idempotent file sinks.

Every sink here can be rerun: a batch, a partition or a key is replaced
rather than appended, so a retried task, a restarted stream or a rerun job
never leaves a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.session import materialize


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> DataFrame:
    """Write ``df`` replacing only the partitions it holds (dynamic overwrite).

    The rows are first rebalanced on the partition columns: adaptive execution
    then packs small folders into few files and splits a hot folder over
    several tasks, instead of every task writing a file into every folder.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))
    return read_table(df.sparkSession, path, df.schema, fmt)


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a written table with the schema it was written with (partition columns included).

    A declared schema also reads a table that holds no rows, where there is
    no file to take a schema from.
    """
    return spark.read.schema(schema).option("basePath", path).format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def insert_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose key the table at ``path`` does not hold yet.

    Stored rows are never replaced or removed, and inserting the same rows
    again adds nothing.  Only the key columns of the stored table are read to
    find what is new.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        stored = read_table(spark, path, df.schema).select(*keys)
        fresh = df.join(stored, on=keys, how="left_anti").select(*df.columns)
    else:
        fresh = df
    (fresh.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by)
     .parquet(path))
    return read_table(spark, path, df.schema)


# Hash buckets of a keyed current-state table; an upsert rewrites only the buckets it touches.
UPSERT_BUCKETS = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def newest_version(spark: SparkSession, path: str) -> int:
    """The highest number of a complete ``v=<n>`` folder in ``path``, 0 if there is none."""
    jvm, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return 0
    found = [status.getPath() for status in fs.listStatus(hpath)]
    return max([int(p.getName()[2:]) for p in found if p.getName().startswith("v=")
                and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))], default=0)


def _current_buckets(spark: SparkSession, path: str) -> tuple[dict[int, int], int]:
    """For a versioned, bucketed table: the newest complete version holding each bucket, and the newest version."""
    jvm, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return {}, 0
    latest: dict[int, int] = {}
    newest = 0
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (name.startswith("v=") and name[2:].isdigit()):
            continue
        version = int(name[2:])
        newest = max(newest, version)
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        for sub in fs.listStatus(status.getPath()):
            bucket = sub.getPath().getName()
            if sub.isDirectory() and bucket.startswith("bucket=") and bucket[7:].isdigit():
                b = int(bucket[7:])
                latest[b] = max(latest.get(b, -1), version)
    return latest, newest


def read_latest_version(spark: SparkSession, path: str, buckets: list[int] | None = None
                        ) -> tuple[DataFrame | None, int]:
    """The current rows of a versioned, bucketed table (optionally of some buckets only), and its newest version."""
    latest, newest = _current_buckets(spark, path)
    chosen = [(b, v) for b, v in sorted(latest.items()) if buckets is None or b in buckets]
    if not chosen:
        return None, newest
    paths = [f"{path.rstrip('/')}/v={v}/bucket={b}" for b, v in chosen]
    return spark.read.parquet(*paths), newest


def upsert_by_key(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
                  order: list[str] | None = None, buckets: int = UPSERT_BUCKETS) -> DataFrame:
    """Merge ``updates`` into the table at ``path``: matching keys are replaced, new keys inserted.

    Among several updates of one key the last in ``order`` wins.  Rows are
    spread over ``buckets`` hash buckets of the key, and a merge writes a new
    version folder (``path/v=<n>/bucket=<b>``) holding only the buckets its
    updates touch, so the cost of a merge follows the updates, not the table.
    Readers take each bucket from its newest complete version, so a merge that
    fails half-way is never seen, and merging the same updates twice gives the
    same table.
    """
    if order:
        latest = F.max_by(F.struct(*[c for c in updates.columns if c not in keys]), F.struct(*order))
        updates = updates.groupBy(*keys).agg(latest.alias("_row")).select(*keys, "_row.*")
    else:
        updates = updates.dropDuplicates(keys)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    # Computed once: finding the buckets and writing them both read this copy.
    updates = materialize(updates.withColumn("bucket", bucket))
    # At most ``buckets`` values: the set of folders this merge rewrites.
    touched = sorted(r[0] for r in updates.select("bucket").distinct().collect())
    current, newest = read_latest_version(spark, path, touched)
    if current is None:
        merged = updates
    else:
        kept = current.withColumn("bucket", bucket).join(updates.select(*keys), on=keys, how="left_anti")
        merged = kept.unionByName(updates)
    target = f"{path.rstrip('/')}/v={newest + 1}"
    # A bucket that outgrows a task is split over several, each writing its own file.
    merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
    result, _ = read_latest_version(spark, path)
    if result is None:
        return spark.createDataFrame([], merged.drop("bucket").schema)
    return result


def batch_writer(path: str, partition_by: list[str] | None = None, fmt: str = "parquet"):
    """A ``foreachBatch`` function that writes each micro-batch under ``batch_id=<id>``.

    The batch's folder is overwritten as a whole, so when a failed batch is
    run again after a restart its output replaces the partial one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path.rstrip('/')}/batch_id={batch_id}"
        writer = batch.write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by :func:`batch_writer`; empty (with ``schema``) if nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return read_table(spark, path, schema + ", batch_id bigint")
