"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC wall-clock time, adaptive query
# execution (partition coalescing and skew-join splitting) and Arrow for the
# few grouped-pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen records, running folds) never expires and can grow
    # beyond memory; RocksDB keeps it on local disk, backed by the checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoints written by materialize() are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for large deployments (tens of terabytes per job), on top of the above:
# many shuffle partitions that adaptive execution coalesces to about 256 MB each,
# large input splits, and skew splitting for joins against hot stations.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For sessions that run streams, on top of the above: every micro-batch runs one state
# task per shuffle partition, however few rows it holds.
STREAM_CONF = {"spark.sql.shuffle.partitions": "200"}


def build_session(master: str | None = None, app_name: str = "skyfold",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  When it
    is unset (local runs and tests) a fresh folder is created and registered,
    so ``DataFrame.checkpoint()`` and the streaming jobs have somewhere to go.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="skyfold-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def written(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write a table once and read it back.

    Spark knows the size of a written table, so it broadcasts one that is small
    and shuffles one that is not; of an aggregate it only has an estimate.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    Multi-pass operators (blocked scans, rank selection, chunked windows) read
    their input more than once; without this, every pass would re-read and
    re-decode the landed records.  The checkpoint is reliable storage, so the
    copy also survives the loss of the executors that wrote it, and its
    partitioning is kept for the passes that follow.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
