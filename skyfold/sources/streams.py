"""Streaming readers over landed files, with declared schemas.

The file source starts from the earliest file when a query has no saved
progress, and remembers which files it has processed in its checkpoint, so a
restarted query continues where it stopped.  On a cluster with a Kafka
connector the same jobs can take ``readStream.format("kafka")`` input instead;
that path is not exercised here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyfold.sources.tables import MQTT_PUBLISHES_SCHEMA, TOPIC_RECORDS_SCHEMA


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of folder ``path``; a single file is streamed from its folder."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def topic_records_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, TOPIC_RECORDS_SCHEMA, files_per_trigger)


def mqtt_publishes_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, MQTT_PUBLISHES_SCHEMA, files_per_trigger)


def arrival_slices(table: DataFrame, slices: int, time_col: str = "appended_at") -> list[DataFrame]:
    """``table`` cut into up to ``slices`` parts of about equal size, in order of arrival time.

    Rows of one time stay together, and rows without a time come first.  Each
    part is a filter on ``time_col``, which the Parquet scan can use to skip data.
    """
    shares = [n / slices for n in range(1, slices)]
    found = table.agg(F.percentile_approx(time_col, shares)).first()[0] if shares else None
    time = F.col(time_col)
    cuts = [F.lit(str(c)).cast("timestamp_ntz") for c in sorted(set(found or []))]
    if not cuts:
        return [table]
    between = [(time > low) & (time <= high) for low, high in zip(cuts, cuts[1:])]
    return [table.where(part) for part in [time.isNull() | (time <= cuts[0]), *between, time > cuts[-1]]]
