import pytest
from pyspark.sql import functions as F

from skyfold.functions.decode import decode
from skyfold.plans import decoding
from tests import brute_force as bf
from tests.brute_decode import brute_decode
from tests.compare import assert_same_rows

# Payloads with the status and reading the rules give them (field "temperature").
CASES = [
    (b'{"temperature":42}', "ok", 42.0),
    (b'{"temperature":-3.5e1}', "ok", -35.0),
    (b'{"temperature":"12.5"}', "ok", 12.5),
    (b'{"temperature":1,"temperature":2}', "ok", 2.0),
    (b'{"temperature":1} junk', "ok", 1.0),
    (b"{}", "defaulted", 0.0),
    (None, "tombstone", None),
    (b"null", "tombstone", None),
    (b"", "malformed", None),
    (b'{"temperature":', "malformed", None),
    (b"42", "malformed", None),
    (b'[{"temperature":1}]', "malformed", None),
    (b"{'temperature':1}", "malformed", None),
    (b'{"temperature":NaN}', "malformed", None),
    (b'{"temperature":1,"x":2}', "unknown_field", None),
    (b'{"humidity":5}', "unknown_field", None),
    (b'{"Temperature":5}', "unknown_field", None),
    (b'{"temperature":"abc"}', "bad_type", None),
    (b'{"temperature":true}', "bad_type", None),
    (b'{"temperature":[1]}', "bad_type", None),
    (b'{"temperature":null}', "null_value", None),
    (b'{"temperature":""}', "null_value", None),
    (b'{"temperature":"NaN"}', "non_finite", None),
    (b'{"temperature":1e999}', "non_finite", None),
    # Further odd payloads.
    (b'\xef\xbb\xbf {"temperature":3}', "ok", 3.0),
    (b'  \n {"temperature":3}\n', "ok", 3.0),
    (b'{"temperature":007}', "malformed", None),
    (b'{"temperature":1,}', "malformed", None),
    (b'{"\\u0074emperature":7}', "ok", 7.0),
    (b'{"temperature\xc3\xa9":7}', "unknown_field", None),
    (b'{"temperature":" 9.5 "}', "ok", 9.5),
    (b'{"temperature":{"v":1}}', "bad_type", None),
    (b'{"temperature":"-Infinity"}', "non_finite", None),
    (b'{"temperature":-1e400}', "non_finite", None),
    (b'{"temperature":"1e999"}', "non_finite", None),
    (b'{"temperature":99.999999999999999999}', "ok", 100.0),
    (b'{"temperature":1,"temperature":null}', "null_value", None),
    (b'{"temperature":null,"temperature":3}', "ok", 3.0),
    (b"\x00\x01\x02", "malformed", None),
    (b"{ }", "defaulted", 0.0),
    (b'{"temperature":-999.9}', "ok", -999.9),
]


@pytest.fixture(scope="module")
def decoded_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(CASES)], "i int, payload binary")
    rows = decode(df, F.lit("temperature")).orderBy("i").collect()
    return [(r.status, r.reading) for r in rows]


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decoding_rules(decoded_cases, i):
    payload, status, reading = CASES[i]
    assert decoded_cases[i] == (status, reading), payload


@pytest.mark.parametrize("i", range(len(CASES)))
def test_brute_force_decoder_agrees_on_cases(i):
    payload, status, reading = CASES[i]
    assert brute_decode(payload, "temperature") == (status, reading)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_readings_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = bf.decoded(root)[["topic", "log_partition", "log_offset", "metric", "status", "reading"]]
    assert_same_rows(decoding.decode_readings(spark, root), expected, rel=0, abs_tol=0)


def test_payload_parsed_once(spark, sf001):
    plan = decoding.decode_readings(spark, sf001).where(F.col("status") == "ok")._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_status_counts(spark, odd):
    d = bf.decoded(odd)
    copies = bf.table(odd, "topic_records")
    copies = copies[copies["topic"].isin(list(bf.specs(odd)["input_topic"]))]
    landed = copies.groupby("topic").size()
    got = decoding.decode_status_counts(spark, odd).toPandas()
    expected = d.groupby(["metric", "status"]).size().rename("records").reset_index()
    merged = got.merge(expected, on=["metric", "status"], suffixes=("", "_e"))
    assert len(merged) == len(got) == len(expected)
    assert (merged["records"] == merged["records_e"]).all()
    assert (got["landed_rows"] >= got["records"]).all()
    assert got["landed_rows"].sum() == landed.sum()


def test_quarantine_partitions_records(spark, odd, tmp_dir):
    got = decoding.quarantine_rejected_records(spark, odd, path=tmp_dir + "/q").toPandas()
    d = bf.decoded(odd)
    rejected = d[d["status"].isin(bf.REJECTED)]
    assert len(got) == len(rejected)
    assert set(got["status"]) <= set(bf.REJECTED)
    keys = set(zip(got.topic, got.log_partition, got.log_offset))
    acc = d[d["status"].isin(bf.ACCEPTED + ("tombstone",))]
    assert not keys & set(zip(acc.topic, acc.log_partition, acc.log_offset))
    original = {(r.topic, r.log_partition, r.log_offset): bytes(r.payload) for r in rejected.itertuples()
                if r.payload is not None}
    for r in got.itertuples():
        assert bytes(r.payload) == original[(r.topic, r.log_partition, r.log_offset)]


def test_unknown_field_inventory(spark, odd):
    from tests.brute_decode import member_names
    d = bf.decoded(odd)
    s = bf.specs(odd).set_index("metric")["field_name"]
    rows = {}
    for r in d[d["status"] == "unknown_field"].itertuples():
        for name in set(member_names(r.payload)) - {s[r.metric]}:
            rows[(r.metric, name)] = rows.get((r.metric, name), 0) + 1
    got = {(r.metric, r.member_name): r.records for r in decoding.unknown_field_inventory(spark, odd).collect()}
    assert got == rows


def test_reject_rate_and_daily_summary(spark, odd):
    d = bf.decoded(odd)
    nt = d[d["status"] != "tombstone"]
    exp = nt.assign(rej=nt["status"].isin(bf.REJECTED)).groupby("msg_key", dropna=False)["rej"].agg(["size", "sum"])
    got = decoding.reject_rate_by_station(spark, odd).toPandas()
    assert len(got) == len(exp)
    assert got["records"].sum() == len(nt) and got["rejected"].sum() == nt["status"].isin(bf.REJECTED).sum()
    summary = decoding.daily_metric_summary(spark, odd).toPandas()
    assert summary["accepted"].sum() == d["status"].isin(bf.ACCEPTED).sum()
    assert summary["rejected"].sum() == d["status"].isin(bf.REJECTED).sum()
    d["day"] = d["appended_at"].dt.date
    assert len(summary) == len(d.groupby(["metric", "day"]))


def test_station_reject_bursts(spark, odd, tmp_path):
    import datetime as dt
    from skyfold.sources.tables import TOPIC_RECORDS_SCHEMA
    root = str(tmp_path)
    spark.read.parquet(f"{odd}/metric_specs.parquet").write.parquet(f"{root}/metric_specs.parquet")
    # Made-up records: st-1 sends good readings for ten hours and garbage in hour 3; st-2 is healthy.
    rows, offset = [], 0
    start = dt.datetime(2026, 3, 2)
    for hour in range(10):
        for minute in (5, 25, 45):
            for station in ("st-1", "st-2"):
                good = not (station == "st-1" and hour == 3)
                payload = b'{"humidity": 55.5}' if good else b'{"humidity": '
                t = start + dt.timedelta(hours=hour, minutes=minute)
                rows.append((offset, "humidity", 0, offset, station, payload, t, t))
                offset += 1
    spark.createDataFrame(rows, TOPIC_RECORDS_SCHEMA).write.parquet(f"{root}/topic_records.parquet")
    got = decoding.station_reject_bursts(spark, root).collect()
    assert [(r.station, r.hour_start, r.records, r.rejected) for r in got] == [
        ("st-1", start + dt.timedelta(hours=3), 3, 3)]
    assert got[0].reject_rate == 1.0 and abs(got[0].baseline_rate - 0.1) < 1e-12


def test_quarantine_reports_counts_per_status(spark, odd, tmp_dir):
    decoding.quarantine_rejected_records(spark, odd, path=tmp_dir + "/q")
    report = {r.status: r.records for r in spark.read.parquet(tmp_dir + "/q/_reject_counts").collect()}
    d = bf.decoded(odd)
    for status in bf.REJECTED:
        assert report[status] == (d["status"] == status).sum()
