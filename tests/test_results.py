"""Result documents against a plain-Python JSON reading of the result records."""

import json
import re

import pandas as pd
import pytest

from skyfold.plans import results
from tests import brute_force as bf
from tests.compare import assert_same_rows

_DECIMAL = re.compile(r"[ \t\n\r]*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?[ \t\n\r]*")


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and _DECIMAL.fullmatch(v):
        return float(v)
    return None


def _parse(payload):
    if payload is None:
        return "tombstone", None, None
    try:
        pairs = json.loads(bytes(payload).decode("utf-8"), object_pairs_hook=list,
                           parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed", None, None
    if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)):
        return "malformed", None, None
    return "ok", sorted({k for k, _ in pairs}, key=lambda k: k.encode("utf-8")), dict(pairs)


@pytest.fixture(scope="module")
def expected_docs(odd):
    rr = bf.table(odd, "result_records").drop_duplicates(["topic", "log_partition", "log_offset"])
    s = bf.specs(odd)
    field = dict(zip(s["result_topic"], s["field_name"]))
    coll = {t: c for t, c in zip(s["result_topic"], s["collection"]) if t is not None}
    rows = []
    for r in rr.itertuples():
        status, members, doc = _parse(None if r.payload is None or r.payload is pd.NA else r.payload)
        f = field.get(r.topic)
        reading = _number(doc.get(f)) if doc is not None and f is not None else None
        avg = _number(doc.get("walking_average")) if doc is not None else None
        c = coll.get(r.topic)
        rows.append((r.topic, r.log_partition, r.log_offset, status, members, reading, avg,
                     c if isinstance(c, str) else "stats", r.msg_key, r.appended_at))
    return pd.DataFrame(rows, columns=["topic", "log_partition", "log_offset", "status", "members", "reading",
                                       "walking_average", "collection", "msg_key", "appended_at"])


def test_parse_documents(spark, odd, expected_docs):
    exp = expected_docs[["topic", "log_partition", "log_offset", "status", "members", "reading", "walking_average"]]
    assert_same_rows(results.parse_documents(spark, odd), exp, rel=0, abs_tol=0)


def test_document_sink_and_batches(spark, odd, expected_docs, tmp_dir):
    ok = expected_docs[expected_docs["status"] == "ok"]
    cols = ["collection", "topic", "log_partition", "log_offset", "msg_key", "reading", "walking_average"]
    sink = results.result_document_sink(spark, odd, path=tmp_dir + "/docs")
    assert_same_rows(sink.select(*cols), ok[cols])
    for doc in sink.select("doc").collect():
        assert isinstance(json.loads(doc.doc), dict)
    # Running the sink again over the same records adds nothing.
    again = results.result_document_sink(spark, odd, path=tmp_dir + "/docs")
    assert again.count() == len(ok)
    written = results.write_documents(spark, odd, path=tmp_dir + "/batches", batch_offsets=97)
    assert_same_rows(written.select(*cols), ok[cols])
    per_batch = written.groupBy("topic", "log_partition", "log_offset").count().where("count > 1").count()
    assert per_batch == 0


def test_upsert_documents_and_latest(spark, odd, expected_docs, tmp_dir):
    ok = expected_docs[expected_docs["status"] == "ok"]
    got = results.upsert_result_documents(spark, odd, path=tmp_dir + "/up").toPandas()
    assert len(got) == len(ok) and got["doc_id"].is_unique
    ids = {f"{r.topic}/{r.log_partition}/{r.log_offset}" for r in ok.itertuples()}
    assert set(got["doc_id"]) == ids
    latest = results.result_latest_per_collection(spark, odd).toPandas().set_index("collection")
    have = ok[ok["walking_average"].notna()].sort_values(["appended_at", "topic", "log_partition", "log_offset"])
    exp = have.groupby("collection").tail(1).set_index("collection")
    assert set(latest.index) == set(exp.index)
    for c, r in exp.iterrows():
        assert latest.loc[c, "topic"] == r["topic"] and latest.loc[c, "walking_average"] == r["walking_average"]


def test_document_sink_never_replaces(spark, odd, tmp_dir):
    from skyfold.sources.sinks import insert_new
    path = tmp_dir + "/db"
    first = spark.createDataFrame([("t", 0, 1, "c", "{}"), ("t", 0, 2, "c", "{}")],
                                  "topic string, log_partition int, log_offset bigint, collection string, doc string")
    insert_new(first, path, ["topic", "log_partition", "log_offset"], ["collection"])
    # A later input holds one stored record with a different body and one new record.
    later = spark.createDataFrame([("t", 0, 2, "c", '{"x": 1}'), ("t", 0, 3, "c", "{}")], first.schema)
    back = insert_new(later, path, ["topic", "log_partition", "log_offset"], ["collection"])
    again = insert_new(later, path, ["topic", "log_partition", "log_offset"], ["collection"])
    rows = sorted((r.log_offset, r.doc) for r in again.collect())
    assert rows == [(1, "{}"), (2, "{}"), (3, "{}")]
    assert back.count() == 3
