"""Property tests: generated payloads and rows, checked against plain statements of the rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyfold.functions.decode import decode
from skyfold.operators.sequence import running_totals, with_previous
from skyfold.operators.stats import latest_and_average
from tests.brute_decode import brute_decode
from tests.compare import assert_same_rows

FIELD = "humidity"

numbers = st.one_of(
    st.integers(-10**30, 10**30).map(str),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.sampled_from(["1e999", "-1e400", "007", "1.", ".5", "+1", "-0", "2.5e-400", "1E+2", "99.999999999999999999",
                     "NaN", "Infinity", "0x10"]),
)
strings = st.one_of(
    numbers.map(lambda n: f'"{n}"'),
    numbers.map(lambda n: f'" {n} "'),
    st.sampled_from(['""', '"abc"', '"--"', '"NaN"', '"Infinity"', '"-Infinity"', '"null"', '"\\u0031"']),
)
values = st.one_of(numbers, strings, st.sampled_from(["null", "true", "false", "[1]", '{"v":1}', "[]", "{}"]))
keys = st.sampled_from([f'"{FIELD}"', '"Humidity"', '"humidityé"', '"\\u0068umidity"', '"x"', "'humidity'",
                        '"humidit\\u0079"', '"hum\\"idity"'])
members = st.lists(st.tuples(keys, values), max_size=3)


@st.composite
def payloads(draw):
    body = "{" + ",".join(f"{k}:{v}" for k, v in draw(members)) + "}"
    body = draw(st.sampled_from(["", " ", "\n", "﻿"])) + body
    if draw(st.booleans()):
        body = body + draw(st.sampled_from([" trailing", "}", " {}", ",", "  ", "\x00"]))
    if draw(st.integers(0, 9)) == 0:
        body = body[: draw(st.integers(0, len(body)))]
    if draw(st.integers(0, 19)) == 0:
        return draw(st.sampled_from([None, b"null", b" null ", b"", b"42", b"[1]", b"\xff\xfe"]))
    return body.encode("utf-8")


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=50, max_size=200))
def test_decoder_agrees_with_plain_rules(spark, batch):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "i int, payload binary")
    got = [(r.status, r.reading) for r in decode(df, F.lit(FIELD)).orderBy("i").collect()]
    assert got == [brute_decode(p, FIELD) for p in batch]


rows = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                          st.integers(0, 3 * 86_400), st.integers(0, 2),
                          st.sampled_from([0.0, 1.5, -2.25, 20.0, 1e6])), min_size=1, max_size=300)


def _frame(spark, data):
    start = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [("m", k, start + dt.timedelta(seconds=s), p, i, v) for i, (k, s, p, v) in enumerate(data)],
        "metric string, station string, appended_at timestamp_ntz, log_partition int, log_offset bigint, "
        "reading double")


ORDER = ["appended_at", "log_partition", "log_offset"]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_blocked_scans_equal_plain_windows(spark, data):
    df = _frame(spark, data)
    w = Window.partitionBy("station").orderBy(*ORDER)
    expected = (df.withColumn("n", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("s", F.sum("reading").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("prev_reading", F.lag("reading").over(w)))
    got = with_previous(running_totals(df, ["station"], ORDER, {"n": F.lit(1).cast("long"), "s": F.col("reading")}),
                        ["station"], ORDER, ["reading"])
    assert_same_rows(got.select(*expected.columns), expected)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows, st.integers(1, 7))
def test_fold_ignores_partitioning(spark, data, parts):
    df = _frame(spark, data)
    once = latest_and_average(df, ["station"])
    spread = latest_and_average(df.repartition(parts), ["station"])
    assert_same_rows(spread, once)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_mark_runs_equals_two_pass_runs(spark, data):
    from skyfold.operators.sequence import mark_runs
    df = _frame(spark, data)
    prev = with_previous(df, ["station"], ORDER, ["reading"])
    starts = F.col("prev_reading").isNull() | (F.col("reading") != F.col("prev_reading"))
    expected = running_totals(prev, ["station"], ORDER, {"run_id": F.when(starts, 1).otherwise(0).cast("long")})
    got = mark_runs(df, ["station"], ORDER, "reading", lambda p, c: c != p)
    assert_same_rows(got.select(*expected.columns), expected)
