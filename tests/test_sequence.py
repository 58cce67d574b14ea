"""Blocked scans against plain windows, on small rows built here, with a hot key and block edges."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyfold.operators.ranks import select_ranks
from skyfold.operators.sequence import running_totals, with_position, with_previous
from tests.compare import assert_same_rows

ORDER = ["appended_at", "log_partition", "log_offset"]


def _rows(seed=3):
    rnd = random.Random(seed)
    start = dt.datetime(2026, 3, 1)
    rows = []
    offset = 0
    for i in range(3000):
        # One hot station with most rows; repeated values make runs; times cross minute and day edges.
        station = "hot" if rnd.random() < 0.7 else f"s{rnd.randint(0, 9)}"
        t = start + dt.timedelta(seconds=int(i * 61 + rnd.randint(0, 3)))
        value = 20.0 if rnd.random() < 0.5 else round(rnd.uniform(-5, 5), 2)
        rows.append(("temperature", station, t, rnd.randint(0, 2), offset, value))
        offset += 1
    rows.append(("temperature", "hot", start + dt.timedelta(days=5), 0, offset, 20.0))
    rows.append(("temperature", "hot", start + dt.timedelta(days=5), 1, offset + 1, -1.0))  # same time, tie on time
    return rows


SCHEMA = "metric string, station string, appended_at timestamp_ntz, log_partition int, log_offset bigint, reading double"


def test_running_totals_equal_plain_window(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = running_totals(df, ["metric", "station"], ORDER, {"n": F.lit(1).cast("long"), "s": F.col("reading")})
    w = Window.partitionBy("metric", "station").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    exp = df.withColumn("n", F.count(F.lit(1)).over(w)).withColumn("s", F.sum("reading").over(w))
    assert_same_rows(got.select(*exp.columns), exp)


def test_totals_of_some_rows_equal_plain_window(spark):
    # Every third row is asked about and has no reading; most minutes hold just one row.
    df = spark.createDataFrame(_rows(), SCHEMA).withColumn("asked", F.col("log_offset") % 3 == 0).withColumn(
        "reading", F.when(~F.col("asked"), F.col("reading")))
    w = Window.partitionBy("station").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    count = F.when(F.col("asked"), 0).otherwise(1).cast("long")
    exp = df.withColumn("n", F.sum(count).over(w)).withColumn("last", F.last("reading", True).over(w)).where("asked")
    assert exp.where("last is null").count() > 0
    got = running_totals(df, ["station"], ORDER, {"n": count}, latest={"last": "reading"}, only=F.col("asked"))
    assert_same_rows(got.select(*exp.columns), exp)
    none = running_totals(df, ["station"], ORDER, {"n": count}, latest={"last": "reading"}, only=F.lit(False))
    assert none.count() == 0


def test_previous_and_positions_equal_plain_window(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    w = Window.partitionBy("station").orderBy(*ORDER)
    exp = df.withColumn("prev_reading", F.lag("reading").over(w)).withColumn("position", F.row_number().over(w))
    got = with_position(with_previous(df, ["station"], ORDER, ["reading"]), ["station"], ORDER)
    assert_same_rows(got.select(*exp.columns), exp)


def test_runs_cross_blocks(spark):
    rows = []
    t0 = dt.datetime(2026, 3, 1, 23, 50)
    for i in range(40):  # a run of 40 equal readings over midnight, one every 30 s
        rows.append(("temperature", "hot", t0 + dt.timedelta(seconds=30 * i), 0, i, 7.5))
    rows.append(("temperature", "hot", t0 + dt.timedelta(seconds=30 * 40), 0, 40, 8.0))
    df = spark.createDataFrame(rows, SCHEMA)
    prev = with_previous(df, ["station"], ORDER, ["reading"])
    starts = F.col("prev_reading").isNull() | (F.col("reading") != F.col("prev_reading"))
    numbered = running_totals(prev, ["station"], ORDER, {"run_id": F.when(starts, 1).otherwise(0).cast("long")})
    runs = numbered.groupBy("run_id").count().orderBy("run_id").collect()
    assert [(r.run_id, r["count"]) for r in runs] == [(1, 40), (2, 1)]


def test_select_ranks_exact(spark):
    rnd = random.Random(5)
    values = [("a", float(rnd.randint(0, 50))) for _ in range(5001)] + [("b", 1.0)] * 7 + [("c", 2.0), ("c", 4.0)]
    df = spark.createDataFrame(values, "g string, v double")
    n = F.col("n")
    out = select_ranks(df, ["g"], "v", {"lo": (0.5, F.floor((n + 1) / 2).cast("long")),
                                        "p99": (0.99, F.ceil(F.lit(0.99) * n).cast("long"))},
                       accuracy=100).toPandas().set_index("g")
    pdf = pd.DataFrame(values, columns=["g", "v"])
    for g, grp in pdf.groupby("g"):
        v = sorted(grp["v"])
        assert out.loc[g, "lo"] == v[(len(v) + 1) // 2 - 1]
        assert out.loc[g, "p99"] == v[-(-99 * len(v) // 100) - 1]
