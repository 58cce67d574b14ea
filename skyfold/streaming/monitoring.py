"""Monitoring streams: decoding outcomes, per-station statistics, event-time windows and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.decode import ACCEPTED
from skyfold.functions.timeutil import utc_instant, utc_wall_clock
from skyfold.operators.records import decode_subscribed
from skyfold.sources.tables import RECORD_KEY
from skyfold.spec import MetricSpec

# How long after the newest device time a window or session stays open for late records.
DEFAULT_LATENESS = "30 minutes"


def status_counts(records: DataFrame, specs: list[MetricSpec]) -> DataFrame:
    """Running count of distinct records per metric and decoding status."""
    decoded = decode_subscribed(records, specs).select(*RECORD_KEY, "metric", "status")
    return decoded.dropDuplicates(RECORD_KEY).groupBy("metric", "status").agg(F.count(F.lit(1)).alias("records"))


def _event_time_readings(records: DataFrame, specs: list[MetricSpec], lateness: str) -> DataFrame:
    decoded = (decode_subscribed(records, specs).where(F.col("status").isin(*ACCEPTED))
               .select(*RECORD_KEY, "metric", "msg_key", utc_instant(F.least("created_at", "appended_at")).alias("event_time"),
                       "appended_at", "reading"))
    # A device clock ahead of the broker's is not believed: one such reading would move the watermark
    # past all others.  It counts at its broker time.  Copies carry the same times, so removing them within the watermark is exact for
    # every record the watermark still admits, and the dedup state stays bounded.
    return (decoded.withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(RECORD_KEY))


def event_time_windows(records: DataFrame, specs: list[MetricSpec], lateness: str = DEFAULT_LATENESS,
                       size: str = "10 minutes") -> DataFrame:
    """Ten-minute device-time windows per metric, emitted once the watermark closes them.

    Records whose device time is older than the watermark (the newest device
    time seen minus ``lateness``) are dropped, as are unset device clocks.
    Because copy removal and the window aggregate are chained stateful steps,
    a record is judged late against the watermark of the previous micro-batch.
    """
    readings = _event_time_readings(records, specs, lateness)
    return (readings.groupBy("metric", F.window("event_time", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("reading").alias("mean_reading"),
                 F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading"))
            .select("metric", utc_wall_clock(F.col("w.start")).alias("window_start"),
                    utc_wall_clock(F.col("w.end")).alias("window_end"),
                    "readings", "mean_reading", "min_reading", "max_reading"))


def station_sessions(records: DataFrame, specs: list[MetricSpec], lateness: str = DEFAULT_LATENESS,
                     gap: str = "15 minutes") -> DataFrame:
    """Session windows per metric and station on device time, closed by the watermark."""
    readings = _event_time_readings(records, specs, lateness).where(F.col("msg_key").isNotNull())
    return (readings.groupBy("metric", F.col("msg_key").alias("station"), F.session_window("event_time", gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("reading").alias("mean_reading"))
            .select("metric", "station", utc_wall_clock(F.col("s.start")).alias("session_start"),
                    utc_wall_clock(F.col("s.end")).alias("session_end"),
                    "readings", "mean_reading"))
