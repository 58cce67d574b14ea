"""One result per accepted reading, from a stream.

Analytic windows are not available on streams, so each micro-batch is numbered
and summed by the blocked scans of the batch backfill, and continues from the
totals that the batch before it stored.  A hot metric is spread over tasks like
any other, and the totals are one row per metric.  The output equals the
backfill when batches follow arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyfold.operators.history import running_average
from skyfold.operators.stats import walking_average
from skyfold.session import materialize
from skyfold.sources.sinks import batch_writer
from skyfold.spec import MetricSpec
from skyfold.streaming.runner import start
from skyfold.streaming.statistics import accepted_stream

OUTPUT_SCHEMA = ("metric string, log_partition int, log_offset bigint, appended_at timestamp_ntz, "
                 "reading double, count bigint, sum double, walking_average double")
TOTALS_SCHEMA = "metric string, count bigint, sum double"


def per_record_sink(out: str, totals: str):
    """``foreachBatch`` writer of every reading's running count, sum and mean to ``out``.

    ``totals`` keeps the totals of all metrics after each batch.  A batch run
    again after a failure starts from the same stored totals and overwrites its
    own folders, so nothing is counted twice.
    """
    write_rows, write_totals = batch_writer(out), batch_writer(totals)

    def write(batch: DataFrame, batch_id: int) -> None:
        readings = materialize(batch)
        if batch_id == 0:
            earlier = readings.sparkSession.createDataFrame([], TOTALS_SCHEMA)
        else:
            earlier = readings.sparkSession.read.schema(TOTALS_SCHEMA).parquet(f"{totals}/batch_id={batch_id - 1}")
        before = earlier.toDF("metric", "_count", "_sum")
        rows = (running_average(readings).join(before, on="metric", how="left")
                .withColumn("count", F.col("count") + F.coalesce("_count", F.lit(0)))
                .withColumn("sum", F.col("sum") + F.coalesce("_sum", F.lit(0.0))))
        write_rows(rows.select("metric", "log_partition", "log_offset", "appended_at", "reading", "count", "sum",
                               walking_average()), batch_id)
        added = readings.groupBy("metric").agg(F.count(F.lit(1)).alias("count"), F.sum("reading").alias("sum"))
        write_totals(added.unionByName(earlier).groupBy("metric")
                     .agg(F.sum("count").alias("count"), F.sum("sum").alias("sum")), batch_id)
    return write


def start_per_record(records: DataFrame, specs: list[MetricSpec], out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Start the per-record stream; results go to ``out`` by batch id, running totals to ``<out>-totals``."""
    readings = accepted_stream(records, specs).select("metric", "log_partition", "log_offset", "appended_at",
                                                      "reading")
    writer = readings.writeStream.outputMode("append").foreachBatch(per_record_sink(out, f"{out}-totals"))
    return start(writer, checkpoint, trigger)
