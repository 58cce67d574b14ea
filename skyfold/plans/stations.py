"""Jobs about single stations: their inventory, their climate, and readings matched in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.timeutil import floor_time
from skyfold.operators.level_shifts import level_shifts
from skyfold.operators.nearest import with_nearest
from skyfold.operators.random_walk import filter_random_walk
from skyfold.operators.ranks import select_ranks
from skyfold.operators.similar_series import similar_series
from skyfold.plans.context import JobContext
from skyfold.session import written
from skyfold.sources.tables import ARRIVAL_ORDER, RECORD_KEY
from skyfold.spec import lookup

# Constants of the Magnus formula for the dew point over water.
MAGNUS_B, MAGNUS_C = 17.62, 243.12


def _in_range(readings: DataFrame, ctx: JobContext) -> DataFrame:
    """Readings within their metric's nominal range, which leaves out fault codes."""
    low, high = (lookup(ctx.specs, "metric", "metric", c) for c in ("low_value", "high_value"))
    return readings.where(F.col("reading").between(low, high))


def _merged_name(name: str) -> Column:
    """A station's name whatever its case and outer white space; null if nothing is left."""
    bare = F.lower(F.btrim(F.col(name), F.lit(" \t\r\n")))
    return F.when(bare != "", bare)


def dew_point_by_station_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean temperature and humidity of each station with the dew point they give.

    A dew point near the temperature warns of fog and condensation, one below
    zero of frost.  Air without any humidity has none.
    """
    ctx = JobContext.open(spark, root)
    readings = _in_range(ctx.accepted(["metric", "msg_key", "appended_at", "reading"]), ctx)
    hours = readings.where("metric in ('temperature', 'humidity') and msg_key is not null").groupBy(
        F.col("msg_key").alias("station"), floor_time("appended_at", "hour").alias("hour_start")).agg(*[
            F.avg(F.when(F.col("metric") == metric, F.col("reading"))).alias(f"mean_{metric}")
            for metric in ("temperature", "humidity")])
    t, h = F.col("mean_temperature"), F.col("mean_humidity")
    g = F.log(F.when(h > 0, h) / 100) + MAGNUS_B * t / (MAGNUS_C + t)
    return hours.where(t.isNotNull() & h.isNotNull()).withColumn("dew_point", MAGNUS_C * g / (MAGNUS_B - g))


def monthly_climate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month: mean temperature, mean daily high and low, and days with frost.

    Each day counts the same, however many readings it has.
    """
    ctx = JobContext.open(spark, root)
    readings = _in_range(ctx.accepted(["metric", "msg_key", "appended_at", "reading"]), ctx)
    days = (readings.where("metric = 'temperature'").withColumn("station", _merged_name("msg_key"))
            .where("station is not null").groupBy("station", floor_time("appended_at", "day").cast("date").alias("day"))
            .agg(F.avg("reading").alias("mean"), F.max("reading").alias("high"), F.min("reading").alias("low")))
    month = F.make_date(F.year("day"), F.month("day"), F.lit(1)).alias("month")
    return days.groupBy("station", month).agg(
        F.count(F.lit(1)).alias("days"), F.avg("mean").alias("mean_temperature"), F.avg("high").alias("mean_high"),
        F.avg("low").alias("mean_low"), F.count_if(F.col("low") < 0).alias("frost_days"))


def station_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every station in records or publishes once, with what it sent and since when.

    Names that differ in case or outer white space are one station.
    """
    ctx = JobContext.open(spark, root)
    records = ctx.tables.topic_records().select(*RECORD_KEY, F.col("msg_key").alias("name"),
                                                F.col("appended_at").alias("at")).distinct()
    publishes = ctx.tables.mqtt_publishes().select("pub_id", F.col("client_id").alias("name"),
                                                   F.col("received_at").alias("at")).distinct()
    seen = records.select("name", "at", "topic").unionByName(publishes.select("name", "at"), allowMissingColumns=True)
    metrics = sorted({(s.metric, s.input_topic) for s in ctx.specs})
    flags = [F.coalesce(F.col("topic") == topic, F.lit(False)) for _, topic in metrics]
    # Once per spelling, so that counting spellings needs no set of names.
    names = seen.groupBy(_merged_name("name").alias("station"), "name").agg(
        F.count("topic").alias("records"), F.count_if(F.col("topic").isNull()).alias("publishes"),
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"),
        *[F.bool_or(flag).alias(f"sends_{n}") for n, flag in enumerate(flags)])
    stations = names.where("station is not null").groupBy("station").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("records").alias("records"), F.sum("publishes").alias("publishes"),
        F.array_compact(F.array(*[F.when(F.bool_or(f"sends_{n}"), F.lit(metric)) for n, (metric, _) in
                                  enumerate(metrics)]).cast("array<string>")).alias("metrics"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return stations.select("station", "spellings", "records", "publishes", "metrics", "first_seen", "last_seen")


def nearest_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Each temperature reading with its station's humidity reading nearest in time, within ten minutes."""
    ctx = JobContext.open(spark, root)
    readings = ctx.accepted(["metric", "msg_key", *ARRIVAL_ORDER, "reading"]).where("msg_key is not null")
    readings = readings.withColumnRenamed("msg_key", "station")
    temperature, humidity = (readings.where(F.col("metric") == m) for m in ("temperature", "humidity"))
    found = with_nearest(temperature, humidity, ["station"], 600, "reading", "humidity")
    return found.select("log_partition", "log_offset", "station", "appended_at", F.col("reading").alias("temperature"),
                        "humidity", "seconds_apart")


def smoothed_temperature(spark: SparkSession, root: str, q: float = 1.0, r: float = 1.0) -> DataFrame:
    """Each station's true temperature at every reading, with its variance.

    ``q`` is the variance of the temperature's change in an hour, ``r`` that of a reading's error.
    """
    ctx = JobContext.open(spark, root)
    readings = _in_range(ctx.accepted(["metric", "msg_key", *ARRIVAL_ORDER, "reading"]), ctx).where(
        "metric = 'temperature' and msg_key is not null").withColumnRenamed("msg_key", "station")
    return filter_random_walk(readings, "station", q, r).select(
        "log_partition", "log_offset", "station", "appended_at", "reading", "estimate", "variance")


def station_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a station's readings jumped against those of all stations, as after a repair or a fault."""
    ctx = JobContext.open(spark, root)
    readings = _in_range(ctx.accepted(["metric", "msg_key", "appended_at", "reading"]), ctx)
    days = written(readings.where("msg_key is not null").groupBy(
        "metric", F.col("msg_key").alias("station"), floor_time("appended_at", "day").cast("date").alias("day"))
        .agg(F.avg("reading").alias("mean")), "station-days")
    n = F.col("n")
    middle = {"lower": (0.5, F.floor((n + 1) / 2).cast("long")), "upper": (0.5, F.ceil((n + 1) / 2).cast("long"))}
    medians = select_ranks(days, ["metric", "day"], "mean", middle)
    levels = days.join(medians, ["metric", "day"]).select(
        "metric", "station", "day", (F.col("mean") - (F.col("lower") + F.col("upper")) / 2).alias("level"))
    return level_shifts(levels, ["metric", "station"])


def daily_courses(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature in each of the 24 clock hours, for stations with readings in all of them."""
    ctx = JobContext.open(spark, root)
    readings = _in_range(ctx.accepted(["metric", "msg_key", "appended_at", "reading"]), ctx)
    hours = (readings.where("metric = 'temperature' and msg_key is not null")
             .groupBy(F.col("msg_key").alias("station"), F.hour("appended_at").alias("hour")).agg(F.avg("reading").alias("mean")))
    courses = hours.groupBy("station").agg(F.sort_array(F.collect_list(F.struct("hour", "mean"))).alias("hours"))
    return courses.where(F.size("hours") == 24).select("station", F.col("hours.mean").alias("course"))


def similar_stations(spark: SparkSession, root: str) -> DataFrame:
    """The five stations whose daily temperature course is most similar to each station's, to stand in for it or check it."""
    return similar_series(daily_courses(spark, root), "station", "course")
