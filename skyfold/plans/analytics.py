"""Analytical jobs over accepted readings of every metric in the specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.functions.timeutil import floor_time, micros, micros_between

from skyfold.operators.ranks import select_ranks
from skyfold.operators.records import distinct_records, subscribed
from skyfold.operators.sequence import mark_runs, with_chunks, with_position, with_previous
from skyfold.operators.stats import arrival_key
from skyfold.plans.context import JobContext
from skyfold.session import materialize, written
from skyfold.sources.tables import ARRIVAL_ORDER, RECORD_KEY
from skyfold.spec import lookup

READING_COLUMNS = ["metric", "topic", "log_partition", "log_offset", "msg_key", "created_at", "appended_at",
                   "reading"]

# Thresholds of the detectors, in the units of the readings.
SPIKE_DELTA = 10.0
STUCK_RUN_MIN = 20
ZSCORE_LIMIT = 4.0
HEAVY_HITTER_SHARE = 0.05
SESSION_GAP_SECONDS = 15 * 60
SILENCE_GAP_SECONDS = 3600
TRAILING_WINDOW = 100
EMA_ALPHA = 0.1
# Rows per chunk of a group for chunked sequential work (moving windows, EMA).
CHUNK_ROWS = 200_000
TREND_ORIGIN = "2026-03-01 00:00:00"


def _readings(spark: SparkSession, root: str, computed_only: bool = False) -> DataFrame:
    return JobContext.open(spark, root, computed_only=computed_only).accepted(READING_COLUMNS)


def _station_readings(spark: SparkSession, root: str, computed_only: bool = False) -> DataFrame:
    return _readings(spark, root, computed_only).where(F.col("msg_key").isNotNull()).withColumnRenamed("msg_key", "station")


def approx_quantiles_per_metric(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per metric (rank error at most n / accuracy)."""
    q = F.percentile_approx("reading", [0.05, 0.5, 0.95], accuracy)
    return (_readings(spark, root).groupBy("metric")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("metric", "readings", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def approx_distinct_stations_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per metric and day (HyperLogLog++)."""
    return (_readings(spark, root).groupBy("metric", F.to_date("appended_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("msg_key", rsd).alias("stations")))


def heavy_hitter_stations(spark: SparkSession, root: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Stations sending at least ``share`` of a metric's accepted readings.

    One grouped count per (metric, station) with map-side partials: a hot
    station is pre-counted in every task, so its share never crowds one task.
    The metric totals (null keys included) come from that small table, not
    from a second scan of the readings.
    """
    counts = (_readings(spark, root)
              .groupBy("metric", F.col("msg_key").alias("station")).agg(F.count(F.lit(1)).alias("readings")))
    totals = counts.groupBy("metric").agg(F.sum("readings").alias("_n"))
    with_total = counts.join(totals, on="metric", how="inner")
    return (with_total.where(F.col("station").isNotNull() & (F.col("readings") >= F.lit(share) * F.col("_n")))
            .select("metric", "station", "readings", (F.col("readings") / F.col("_n")).alias("share")))


def exact_daily_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median reading per metric and UTC day of arrival."""
    values = materialize(_readings(spark, root).select("metric", F.to_date("appended_at").alias("day"), "reading"))
    n = F.col("n")
    targets = {"lower": (0.5, F.floor((n + 1) / 2).cast("long")), "upper": (0.5, F.ceil((n + 1) / 2).cast("long"))}
    out = select_ranks(values, ["metric", "day"], "reading", targets)
    return out.select("metric", "day", F.col("n").alias("readings"),
                      ((F.col("lower") + F.col("upper")) / 2).alias("median"))


def reading_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Readings per metric in buckets one unit wide, keyed by the floor of the reading."""
    return (_readings(spark, root).groupBy("metric", F.floor("reading").cast("long").alias("bucket_low"))
            .agg(F.count(F.lit(1)).alias("readings")))


def zscore_anomalies(spark: SparkSession, root: str, limit: float = ZSCORE_LIMIT) -> DataFrame:
    """Readings more than ``limit`` population standard deviations from their metric's mean."""
    readings = materialize(_readings(spark, root))
    moments = written(readings.groupBy("metric").agg(
        F.avg("reading").alias("_mean"), F.stddev_pop("reading").alias("_std")), "moments")
    scored = (readings.join(moments, on="metric", how="inner").where(F.col("_std") > 0)
              .withColumn("zscore", (F.col("reading") - F.col("_mean")) / F.col("_std")))
    return (scored.where(F.abs("zscore") > F.lit(limit))
            .select("metric", "log_partition", "log_offset", F.col("msg_key").alias("station"), "reading", "zscore"))


def out_of_range_readings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted readings outside their metric's nominal range (they still count)."""
    ctx = JobContext.open(spark, root)
    low = lookup(ctx.specs, "metric", "metric", "low_value")
    high = lookup(ctx.specs, "metric", "metric", "high_value")
    readings = ctx.accepted(READING_COLUMNS)
    side = F.when(F.col("reading") < low, "low").when(F.col("reading") > high, "high")
    return (readings.withColumn("side", side).where(F.col("side").isNotNull())
            .select("metric", "topic", "log_partition", "log_offset", F.col("msg_key").alias("station"),
                    "reading", "side"))


def stuck_sensor_runs(spark: SparkSession, root: str, min_run: int = STUCK_RUN_MIN) -> DataFrame:
    """Runs of at least ``min_run`` consecutive equal readings from one station."""
    keys = ["metric", "station"]
    readings = materialize(_station_readings(spark, root))
    runs = mark_runs(readings, keys, ARRIVAL_ORDER, "reading", lambda prev, cur: cur != prev)
    order = arrival_key(ARRIVAL_ORDER)
    grouped = runs.groupBy(*keys, "run_id").agg(
        F.count(F.lit(1)).alias("run_length"), F.first("reading").alias("value"),
        F.min_by("log_offset", order).alias("first_offset"), F.max_by("log_offset", order).alias("last_offset"),
        F.min_by("appended_at", order).alias("run_start"))
    return (grouped.where(F.col("run_length") >= min_run)
            .select("metric", "station", "run_start", "value", "run_length", "first_offset", "last_offset"))


def rate_of_change_spikes(spark: SparkSession, root: str, threshold: float = SPIKE_DELTA) -> DataFrame:
    """Readings that jump more than ``threshold`` from the station's previous reading."""
    readings = materialize(_station_readings(spark, root))
    prev = with_previous(readings, ["metric", "station"], ARRIVAL_ORDER, ["reading"])
    delta = F.col("reading") - F.col("prev_reading")
    return (prev.where(F.col("prev_reading").isNotNull() & (F.abs(delta) > threshold))
            .select("metric", "station", "log_partition", "log_offset", "reading",
                    F.col("prev_reading").alias("previous"), delta.alias("delta")))


def station_linear_trend(spark: SparkSession, root: str, origin: str = TREND_ORIGIN) -> DataFrame:
    """Least-squares slope (units per day) and intercept of each station's readings."""
    t = micros_between(F.lit(origin).cast("timestamp_ntz"), "appended_at") / F.lit(86_400e6)
    fitted = (_station_readings(spark, root).withColumn("t", t)
              .groupBy("metric", "station")
              .agg(F.count(F.lit(1)).alias("readings"), F.min("t").alias("_t0"), F.max("t").alias("_t1"),
                   F.regr_slope("reading", "t").alias("slope"), F.regr_intercept("reading", "t").alias("intercept")))
    return (fitted.where((F.col("readings") >= 2) & (F.col("_t0") < F.col("_t1")))
            .select("metric", "station", "readings", "slope", "intercept"))


def pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per (station, minute) with both, the mean temperature and humidity.

    Conditional aggregation in one grouped pass replaces a join of the two
    metrics: no second shuffle, and a hot station is pre-aggregated per task.
    """
    readings = _station_readings(spark, root, computed_only=True).where(F.col("metric").isin("temperature", "humidity"))
    temp = F.when(F.col("metric") == "temperature", F.col("reading"))
    hum = F.when(F.col("metric") == "humidity", F.col("reading"))
    per_minute = (readings.groupBy("station", floor_time("appended_at", "minute").alias("minute"))
                  .agg(F.avg(temp).alias("mean_temperature"), F.avg(hum).alias("mean_humidity"),
                       F.count(temp).alias("_nt"), F.count(hum).alias("_nh")))
    return (per_minute.where((F.col("_nt") > 0) & (F.col("_nh") > 0))
            .select("station", "minute", "mean_temperature", "mean_humidity",
                    F.least("_nt", "_nh").alias("pairs_basis")))


def temperature_humidity_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Station-minutes reporting both temperature and humidity, with both means."""
    return pairs(spark, root)


def temperature_humidity_correlation(spark: SparkSession, root: str, min_minutes: int = 3) -> DataFrame:
    """Pearson correlation of minute means of temperature and humidity, per station."""
    p = pairs(spark, root)
    # corr() fails on a station with constant means, before any filter can drop it.
    out = p.groupBy("station").agg(
        F.count(F.lit(1)).alias("minutes"), F.covar_pop("mean_temperature", "mean_humidity").alias("_cov"),
        (F.stddev_pop("mean_temperature") * F.stddev_pop("mean_humidity")).alias("_spread"),
        F.min("mean_temperature").alias("_t0"), F.max("mean_temperature").alias("_t1"),
        F.min("mean_humidity").alias("_h0"), F.max("mean_humidity").alias("_h1"))
    varies = (F.col("_t0") < F.col("_t1")) & (F.col("_h0") < F.col("_h1")) & (F.col("_spread") > 0)
    return (out.where((F.col("minutes") >= min_minutes) & varies)
            .select("station", "minutes", F.try_divide("_cov", "_spread").alias("correlation")))


def humidity_on_temperature_regression(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary least squares of minute-mean humidity on minute-mean temperature."""
    p = pairs(spark, root)
    return p.agg(F.count(F.lit(1)).alias("pairs"),
                 F.regr_slope("mean_humidity", "mean_temperature").alias("slope"),
                 F.regr_intercept("mean_humidity", "mean_temperature").alias("intercept"),
                 F.regr_r2("mean_humidity", "mean_temperature").alias("r2"))


def station_wide_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One row per station: its latest temperature, humidity and pressure side by side."""
    ctx = JobContext.open(spark, root, computed_only=True)
    readings = ctx.accepted(READING_COLUMNS).where(F.col("msg_key").isNotNull())
    order = arrival_key(ARRIVAL_ORDER)

    def latest(metric: str) -> F.Column:
        return F.max_by(F.when(F.col("metric") == metric, F.col("reading")),
                        F.when(F.col("metric") == metric, order)).alias(f"latest_{metric}")

    return (readings.groupBy(F.col("msg_key").alias("station"))
            .agg(latest("temperature"), latest("humidity"), latest("pressure"),
                 F.max("appended_at").alias("last_seen")))


def station_sessions(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per metric and station: runs with no silence longer than the gap.

    Readings of a station in one slice of time, as long as the gap, are always of one session.  So only slices are
    put in order, and a station has about 35,000 of 15 minutes in a year at most, however often it reports.
    """
    keys = ["metric", "station"]
    gap = gap_seconds * 1_000_000
    at = micros("appended_at")
    slices = (materialize(_station_readings(spark, root)).where(F.col("appended_at").isNotNull())
              .groupBy(*keys, (at - F.pmod(at, F.lit(max(gap, 1)))).alias("slice"))
              .agg(F.min("appended_at").alias("first"), F.max("appended_at").alias("last"),
                   F.count(F.lit(1)).alias("readings"), F.sum("reading").alias("total"))
              .select(*keys, F.struct("first", "last").alias("span"), "readings", "total"))
    sessions = mark_runs(slices, keys, ["span"], "span",
                         lambda prev, cur: micros_between(prev["last"], cur["first"]) > F.lit(gap),
                         name="session_id", unit=None)
    return (sessions.groupBy(*keys, "session_id")
            .agg(F.min("span.first").alias("session_start"), F.max("span.last").alias("session_end"),
                 F.sum("readings").alias("readings"), (F.sum("total") / F.sum("readings")).alias("mean_reading"))
            .select("metric", "station", "session_start", "session_end", "readings", "mean_reading"))


def station_silence_gaps(spark: SparkSession, root: str, gap_seconds: int = SILENCE_GAP_SECONDS) -> DataFrame:
    """Silences longer than the gap between consecutive records of a station, any subscribed topic."""
    ctx = JobContext.open(spark, root)
    records = subscribed(ctx.tables.topic_records(), ctx.specs).where(F.col("msg_key").isNotNull())
    records = materialize(distinct_records(records.select(*RECORD_KEY, F.col("msg_key").alias("station"),
                                                          "appended_at")))
    order = ["appended_at", "topic", "log_partition", "log_offset"]
    prev = with_previous(records, ["station"], order, ["appended_at"])
    micros = micros_between("prev_appended_at", "appended_at")
    return (prev.where(F.col("prev_appended_at").isNotNull() & (micros > F.lit(gap_seconds * 1_000_000)))
            .select("station", F.col("prev_appended_at").alias("gap_start"), F.col("appended_at").alias("gap_end"),
                    F.floor(micros / F.lit(1_000_000)).cast("long").alias("gap_seconds")))


def hourly_event_time_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean reading per metric and device-time hour; late records count where they belong."""
    late = micros_between("created_at", "appended_at") > F.lit(60_000_000)
    return (_readings(spark, root).groupBy("metric", floor_time("created_at", "hour").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("reading").alias("mean_reading"),
                 F.count_if(late).alias("late_readings")))


def sliding_window_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean reading per metric over 10-minute device-time windows starting every minute.

    All readings of a minute fall into the same windows, so minutes are added up before they are spread over them.
    """
    per_minute = (_readings(spark, root).groupBy("metric", floor_time("created_at", "minute").alias("_minute"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("reading").alias("_sum")))
    return (per_minute.groupBy("metric", F.window("_minute", "10 minutes", "1 minute").alias("w"))
            .agg(F.sum("_n").alias("readings"), (F.sum("_sum") / F.sum("_n")).alias("mean_reading"))
            .select("metric", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "mean_reading"))


def minute_ohlc_downsample(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars per metric: first, highest, lowest and last reading, and the count."""
    order = arrival_key(ARRIVAL_ORDER)
    return (_readings(spark, root).groupBy("metric", floor_time("appended_at", "minute").alias("minute"))
            .agg(F.min_by("reading", order).alias("open"), F.max("reading").alias("high"),
                 F.min("reading").alias("low"), F.max_by("reading", order).alias("close"),
                 F.count(F.lit(1)).alias("readings")))


def trailing_moving_average(spark: SparkSession, root: str, size: int = TRAILING_WINDOW,
                            chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Mean of the last ``size`` readings of the metric at each reading.

    Positions come from a blocked scan; each chunk of positions also receives
    the ``size - 1`` rows before it, so a bounded window inside the chunk sees
    exactly the rows it needs.
    """
    ctx = JobContext.open(spark, root, computed_only=True)
    readings = materialize(ctx.accepted(["metric", "log_partition", "log_offset", "appended_at", "reading"]))
    positioned = materialize(with_position(readings, ["metric"], ARRIVAL_ORDER))
    chunks = with_chunks(positioned, ["metric"], "position", chunk_rows, size - 1)
    w = Window.partitionBy("metric", "_chunk").orderBy("position").rowsBetween(-(size - 1), 0)
    out = (chunks.withColumn("window_count", F.count(F.lit(1)).over(w))
           .withColumn("moving_average", F.avg("reading").over(w)).where(F.col("_native")))
    return out.select("metric", "log_partition", "log_offset", "reading", "window_count", "moving_average")


def exponential_moving_average(spark: SparkSession, root: str, alpha: float = EMA_ALPHA,
                               chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Exponentially weighted mean per metric in arrival order.

    ``ema_1 = x_1`` and ``ema_i = alpha * x_i + (1 - alpha) * ema_(i-1)``.  The
    recurrence is linear, so what a chunk of positions adds to its last mean is
    a weighted sum of its readings.  Those sums, one row per chunk, give the
    mean each chunk starts from; then all chunks run side by side.
    """
    keep = 1.0 - alpha
    ctx = JobContext.open(spark, root, computed_only=True)
    readings = materialize(ctx.accepted(["metric", "log_partition", "log_offset", "appended_at", "reading"]))
    place = F.col("position") - 1
    chunks = (materialize(with_position(readings, ["metric"], ARRIVAL_ORDER))
              .select("metric", "log_partition", "log_offset", "position", "reading",
                      F.floor(place / F.lit(chunk_rows)).cast("long").alias("_chunk")))
    weight = F.lit(alpha) * F.pow(F.lit(keep), F.lit(chunk_rows - 1) - place % F.lit(chunk_rows))
    ends = chunks.groupBy("metric", "_chunk").agg(
        F.sum(weight * F.col("reading")).alias("_added"),
        F.max(F.when(F.col("position") == 1, F.col("reading"))).alias("_first"))

    def start_means(pdf):
        pdf = pdf.sort_values("_chunk")
        starts = [pdf["_first"].iloc[0]]
        for added in pdf["_added"].iloc[:-1]:
            starts.append(added + keep ** chunk_rows * starts[-1])
        return pdf[["metric", "_chunk"]].assign(_start=starts)

    def run(pdf):
        import numpy as np
        pdf = pdf.sort_values("position")
        # Blocks of readings times a triangle of weights; only the step from block to block is a loop.
        size = 256
        age = np.subtract.outer(np.arange(size), np.arange(size))
        weights = np.where(age >= 0, alpha * keep ** np.maximum(age, 0), 0.0)
        x = np.zeros(-(-len(pdf) // size) * size)
        x[:len(pdf)] = pdf["reading"]
        means = x.reshape(-1, size) @ weights.T
        fade, last = keep ** np.arange(1, size + 1), pdf["_start"].iloc[0]
        for block in means:
            block += fade * last
            last = block[-1]
        return pdf[["metric", "log_partition", "log_offset", "position"]].assign(ema=means.ravel()[:len(pdf)])

    starts = ends.groupBy("metric").applyInPandas(start_means, "metric string, _chunk long, _start double")
    schema = "metric string, log_partition int, log_offset long, position long, ema double"
    return chunks.join(starts, on=["metric", "_chunk"]).groupBy("metric", "_chunk").applyInPandas(run, schema)


def forward_filled_minute_series(spark: SparkSession, root: str) -> DataFrame:
    """A gap-free one-minute series per metric, carrying the last reading forward.

    The minute grid is generated per day (at most 1,440 rows per generator
    row), filled within each day, and seeded from the last value of the
    nearest earlier day with readings.
    """
    readings = _readings(spark, root)
    order = arrival_key(ARRIVAL_ORDER)
    per_minute = materialize(readings.groupBy("metric", floor_time("appended_at", "minute").alias("minute"))
                             .agg(F.max_by("reading", order).alias("_last")))
    bounds = per_minute.groupBy("metric").agg(F.min("minute").alias("_first"), F.max("minute").alias("_final"))
    days = bounds.select("metric", "_first", "_final", F.explode(F.sequence(
        floor_time("_first", "day"), floor_time("_final", "day"), F.expr("INTERVAL 1 DAY"))).alias("_day"))
    grid = days.select("metric", "_day", F.explode(F.sequence(
        F.greatest("_day", "_first"),
        F.least(F.col("_day") + F.expr("INTERVAL 1439 MINUTES"), F.col("_final")),
        F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    filled = grid.join(per_minute, on=["metric", "minute"], how="left")
    in_day = Window.partitionBy("metric", "_day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    filled = filled.withColumn("_in_day", F.last("_last", ignorenulls=True).over(in_day))
    day_last = (per_minute.groupBy("metric", floor_time("minute", "day").alias("_day"))
                .agg(F.max_by("_last", "minute").alias("_day_last")))
    carry = day_last.select("metric", "_day", F.lag("_day_last").over(
        Window.partitionBy("metric").orderBy("_day")).alias("_carry"), "_day_last")
    # Days without readings carry the value of the last earlier day that had one.
    all_days = days.select("metric", "_day").join(carry, on=["metric", "_day"], how="left")
    w_days = Window.partitionBy("metric").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    seeds = all_days.select("metric", "_day", F.last("_day_last", ignorenulls=True).over(w_days).alias("_seed"))
    out = filled.join(seeds, on=["metric", "_day"], how="left")
    return out.select("metric", "minute", F.coalesce("_in_day", "_seed").alias("value"),
                      F.col("_last").isNull().alias("filled"))


# DuckDB statement of what the job above returns, used by the tests.

STATION_SILENCE_GAPS_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, log_partition, log_offset) AS rn
                 FROM topic_records WHERE topic IN (SELECT input_topic FROM metric_specs)) WHERE rn = 1),
g AS (SELECT msg_key AS station, appended_at,
             lag(appended_at) OVER (PARTITION BY msg_key ORDER BY appended_at) AS prev
      FROM d WHERE msg_key IS NOT NULL)
SELECT station, prev AS gap_start, appended_at AS gap_end,
       floor((epoch_us(appended_at) - epoch_us(prev)) / 1e6)::BIGINT AS gap_seconds
FROM g WHERE epoch_us(appended_at) - epoch_us(prev) > 3600000000
"""
