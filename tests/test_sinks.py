import os

from skyfold.sources.sinks import upsert_by_key, write_partitions
from tests.compare import assert_same_rows


def test_upsert_rewrites_only_touched_buckets(spark, tmp_dir):
    path = tmp_dir + "/docs"
    first = spark.createDataFrame([(f"d{i}", i * 1.0) for i in range(200)], "doc_id string, value double")
    upsert_by_key(spark, first, path, ["doc_id"], buckets=16)
    change = spark.createDataFrame([("d3", -1.0), ("new", 5.0), ("new", 5.0)], "doc_id string, value double")
    table = upsert_by_key(spark, change, path, ["doc_id"], buckets=16)
    again = upsert_by_key(spark, change, path, ["doc_id"], buckets=16)
    expected = [(f"d{i}", -1.0 if i == 3 else i * 1.0) for i in range(200)] + [("new", 5.0)]
    assert_same_rows(table, spark.createDataFrame(expected, "doc_id string, value double").toPandas())
    assert_same_rows(again, table.toPandas())
    rewritten = [d for d in os.listdir(path + "/v=2") if d.startswith("bucket=")]
    assert 1 <= len(rewritten) <= 2


def test_partition_overwrite_replaces_only_its_partitions(spark, tmp_dir):
    path = tmp_dir + "/t"
    write_partitions(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path, ["k"])
    back = write_partitions(spark.createDataFrame([("a", 3)], "k string, v int"), path, ["k"])
    assert sorted((r.k, r.v) for r in back.collect()) == [("a", 3), ("b", 2)]
