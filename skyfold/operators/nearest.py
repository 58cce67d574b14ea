"""Rows matched with the nearest row in time of another table, before or after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.timeutil import micros
from skyfold.sources.tables import ARRIVAL_ORDER


def with_nearest(rows: DataFrame, others: DataFrame, keys: list[str], seconds: int, value: str, name: str) -> DataFrame:
    """Add the ``value`` of the nearest of ``others`` with the same ``keys`` as ``name``, and ``seconds_apart``.

    Both are null if none lies within ``seconds``, bound included.  Of equally
    near ones the first in arrival order is taken.  Time is cut into slots of
    that length, and each of ``others`` is also put into the slots beside its
    own.  A row then finds its match within its slot, so a key with very many
    rows is spread over as many tasks as it has slots, and rows are never paired.
    """
    width = seconds * 1_000_000
    # One row per time: the first to arrive.
    first = (others.groupBy(*keys, "appended_at")
             .agg(F.min_by(value, F.struct(*ARRIVAL_ORDER)).alias("_value"))
             .withColumn("_at", micros("appended_at")).drop("appended_at"))
    slot = F.floor(F.col("_at") / width)
    offered = first.withColumn("_slot", F.explode(F.array(slot - 1, slot, slot + 1))).withColumn(
        "_other", F.struct("_at", "_value")).drop("_value")
    asking = rows.withColumn("_at", micros("appended_at")).withColumn("_slot", slot).withColumn("_asks", F.lit(True))
    both = asking.unionByName(offered, allowMissingColumns=True)
    # At equal times the others come first either way, so both sides see them.
    def seen(order):
        window = Window.partitionBy(*keys, "_slot").orderBy(order, F.col("_asks").asc_nulls_first())
        return F.last("_other", ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0))
    matched = both.withColumns({"_before": seen(F.col("_at").asc()), "_after": seen(F.col("_at").desc())}).where("_asks")
    before, after = F.col("_at") - F.col("_before._at"), F.col("_after._at") - F.col("_at")
    nearest = F.when(after.isNull() | (before <= after), F.col("_before")).otherwise(F.col("_after"))
    near = matched.withColumn("_near", nearest).withColumn(
        "_near", F.when(F.abs(F.col("_near._at") - F.col("_at")) <= width, F.col("_near")))
    return near.select(*rows.columns, F.col("_near._value").alias(name),
                       ((F.col("_near._at") - F.col("_at")) / 1e6).alias("seconds_apart"))
