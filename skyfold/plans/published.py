"""Published results against the records they were computed from: how late they came, and whether they are right.

A *version* is a result record whose input position is known: it includes every
record of the metric's input topic up to that position in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.documents import document_columns
from skyfold.functions.timeutil import floor_time, seconds_between
from skyfold.operators.records import distinct_records
from skyfold.operators.sequence import running_totals, with_following_min
from skyfold.operators.stats import walking_average
from skyfold.plans.context import JobContext
from skyfold.session import materialize
from skyfold.sources.tables import ARRIVAL_ORDER, RECORD_KEY
from skyfold.spec import lookup, topic_filter

INPUT_KEY = ["input_topic", "input_partition", "input_offset"]
# Published numbers may differ from the recomputed ones by this share.
TOLERANCE = 1e-9


def versions(ctx: JobContext) -> DataFrame:
    """Every version with its metric, when it was published and what it says.

    ``appended_at``, ``log_partition`` and ``log_offset`` are those of the last
    record it includes; ``result`` names the result record itself.  Results
    whose position is unknown, names no landed record or one of another topic,
    or lies after the result are left out.
    """
    def of_topic(attribute: str) -> F.Column:
        return lookup(ctx.specs, "topic", "result_topic", attribute)

    results = distinct_records(ctx.tables.result_records().where(of_topic("metric").isNotNull())
                               .select(*RECORD_KEY, "payload", F.col("appended_at").alias("published_at")))
    positions = ctx.tables.result_inputs().select(*RECORD_KEY, *INPUT_KEY).distinct()
    known = (document_columns(results, of_topic("field_name")).join(positions, RECORD_KEY)
             .where(F.col("input_topic") == of_topic("input_topic"))
             .select(*INPUT_KEY, of_topic("metric").alias("metric"), "published_at",
                     F.struct(*RECORD_KEY, F.col("reading").alias("latest"), F.col("walking_average").alias("average"))
                     .alias("result")))
    landed = (ctx.tables.topic_records().where(topic_filter(ctx.specs))
              .select(*[F.col(c).alias(k) for c, k in zip(RECORD_KEY, INPUT_KEY)], "appended_at").distinct())
    return (known.join(landed, INPUT_KEY).where(F.col("published_at") >= F.col("appended_at"))
            .select("metric", "appended_at", F.col("input_partition").alias("log_partition"),
                    F.col("input_offset").alias("log_offset"), "published_at", "result"))


def _readings_and_versions(ctx: JobContext) -> DataFrame:
    """Accepted readings and versions in one table; at equal places the reading comes first (``is_version``)."""
    readings = ctx.accepted(["metric", *ARRIVAL_ORDER, "reading"]).withColumn("is_version", F.lit(False))
    return readings.unionByName(versions(ctx).withColumn("is_version", F.lit(True)), allowMissingColumns=True)


def result_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Delay from a reading's broker time to the first published result that includes it, per metric and hour."""
    ctx = JobContext.open(spark, root, computed_only=True)
    first = with_following_min(materialize(_readings_and_versions(ctx)), ["metric"], [*ARRIVAL_ORDER, "is_version"],
                               "published_at", "first_published_at")
    delay = seconds_between("appended_at", "first_published_at")
    return (first.where(~F.col("is_version"))
            .groupBy("metric", floor_time("appended_at", "hour").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count("first_published_at").alias("published"),
                 F.avg(delay).alias("mean_delay_seconds"), F.max(delay).alias("max_delay_seconds")))


def audit_published_results(spark: SparkSession, root: str) -> DataFrame:
    """Every version's published numbers beside those recomputed from the records it includes."""
    ctx = JobContext.open(spark, root, computed_only=True)
    reading = ~F.col("is_version")
    totals = running_totals(
        _readings_and_versions(ctx).drop("published_at"), ["metric"], [*ARRIVAL_ORDER, "is_version"],
        {"count": F.when(reading, 1).otherwise(0).cast("long"), "sum": F.coalesce("reading", F.lit(0.0))},
        latest={"expected_latest": "reading"}, only=F.col("is_version"))
    audited = totals.withColumn("expected_average", walking_average())

    def agrees(published: str, expected: str) -> F.Column:
        return F.abs(F.col(published) - F.col(expected)) <= F.lit(TOLERANCE) * F.abs(expected)

    return audited.select(
        "result.topic", "result.log_partition", "result.log_offset", "metric", F.col("count").alias("expected_count"),
        "expected_latest", "expected_average", F.col("result.latest").alias("published_latest"),
        F.col("result.average").alias("published_average"),
        F.coalesce(agrees("result.latest", "expected_latest") & agrees("result.average", "expected_average"),
                   F.lit(False)).alias("correct"))
