"""A stored history of running averages that late records correct in place.

The history is kept in blocks, one per metric and day.  Rows hold their count
and sum within the block only, and a small table of blocks holds the totals.  What came
before a block is the sum of the totals before it, so a record that lands late
changes the rows of its own block and nothing but offsets after it.

Every landing writes a new version: the changed blocks with all their rows, and
the whole table of blocks, which says which version holds each.  A version
counts once its table of blocks is complete, so a landing that fails half-way is
never seen, and earlier versions can still be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.timeutil import floor_time
from skyfold.operators.sequence import exclusive_prefix, running_totals
from skyfold.operators.stats import walking_average
from skyfold.session import materialize
from skyfold.sources.sinks import newest_version
from skyfold.sources.tables import ARRIVAL_ORDER

READING_COLUMNS = ["metric", "log_partition", "log_offset", "appended_at", "reading"]
BLOCK = ["metric", "day"]
_ROWS = ("log_partition int, log_offset bigint, appended_at timestamp_ntz, reading double, count bigint, sum double, "
         "version int, metric string, day date")
_BLOCKS = "metric string, day date, version int, count bigint, sum double"


def _blocks(spark: SparkSession, path: str, version: int) -> DataFrame:
    if not version:
        return spark.createDataFrame([], _BLOCKS)
    return spark.read.schema(_BLOCKS).parquet(f"{path}/blocks/v={version}")


def _rows(spark: SparkSession, path: str, blocks: DataFrame) -> DataFrame:
    """The current rows of ``blocks``; other folders are not read."""
    stored = spark.read.schema(_ROWS).parquet(f"{path}/rows")
    return stored.join(blocks.select("version", *BLOCK), ["version", *BLOCK])


def land_readings(readings: DataFrame, path: str) -> int:
    """Add accepted readings to the history at ``path`` and return its new version.

    They may lie anywhere in time.  Readings that are stored already, by
    partition and offset, are not added again.  Only blocks with new readings
    are read and written.
    """
    spark = readings.sparkSession
    version = newest_version(spark, f"{path}/blocks")
    blocks = _blocks(spark, path, version)
    new = materialize(readings.select(*READING_COLUMNS).withColumn("day", floor_time("appended_at", "day").cast("date")))
    if version:
        touched = blocks.join(new.select(*BLOCK).distinct(), BLOCK, "left_semi")
        kept = _rows(spark, path, touched).select(*new.columns)
        new = kept.unionByName(new.join(kept, ["metric", "log_partition", "log_offset"], "left_anti"))
    # Totals restart with every block; within it they are taken minute by minute, so no task holds a whole block.
    totals = running_totals(new, BLOCK, ARRIVAL_ORDER, {"count": F.lit(1).cast("long"), "sum": F.col("reading")})
    target = f"{path}/rows/version={version + 1}"
    totals.hint("rebalance", *BLOCK).write.mode("overwrite").partitionBy(*BLOCK).parquet(target)
    changed = (spark.read.schema(_ROWS).option("basePath", f"{path}/rows").parquet(target).groupBy(*BLOCK)
               .agg(F.lit(version + 1).alias("version"), F.max("count").alias("count"), F.sum("reading").alias("sum")))
    unchanged = blocks.join(changed, BLOCK, "left_anti")
    # One row per metric and day.
    unchanged.unionByName(changed).coalesce(1).write.mode("overwrite").parquet(f"{path}/blocks/v={version + 1}")
    return version + 1


def read_history(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Every reading with its running count, sum and average, now or as of an earlier ``version``."""
    blocks = _blocks(spark, path, newest_version(spark, f"{path}/blocks") if version is None else version)
    offsets = exclusive_prefix(blocks, ["metric"], "day", ["count", "sum"], span_unit=None).drop("count", "sum")
    rows = spark.read.schema(_ROWS).parquet(f"{path}/rows").join(offsets, ["version", *BLOCK])
    return rows.select(*READING_COLUMNS, (F.col("count") + F.col("count_before")).alias("count"),
                       (F.col("sum") + F.col("sum_before")).alias("sum")).withColumn("walking_average", walking_average())
