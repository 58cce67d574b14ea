"""Sharding by a k-d tree; all documents are made up for the tests."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from skyfold.llm.shard_tree import _points, fit_tree, place, text_bytes, write_shards

SCHEMA = "doc_id long, text string, source string, lang string"


def made_up(n, seed=3):
    rng = random.Random(seed)
    rows = [(i, "x" * int(rng.lognormvariate(5, 1)) + str(i), f"s{rng.randint(0, 3)}", rng.choice(["en", "de", None]))
            for i in range(n)]
    # A third of the rows are copies of one text.
    return [(i, "copy " * 40, s, "en") if i % 3 == 0 else (i, t, s, lang) for i, t, s, lang in rows]


def shards_of(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    return shards


@pytest.mark.parametrize("shards", [1, 7, 16])
def test_shards_hold_every_document_once_and_are_of_equal_size(spark, tmp_path, shards):
    docs = made_up(3000)
    written = write_shards(spark.createDataFrame(docs, SCHEMA).repartition(5), f"{tmp_path}/out", shards=shards)
    rows = written.collect()
    assert Counter((r["doc_id"], r["text"], r["source"], r["lang"]) for r in rows) == Counter(docs)
    dealt, share = shards_of(rows), sum(len(t) + 1 for _, t, _, _ in docs) / shards
    assert sorted(dealt) == list(range(shards))
    longest = max(len(t) for _, t, _, _ in docs)
    for held in dealt.values():
        assert abs(sum(len(r["text"]) + 1 for r in held) - share) <= 0.02 * share + longest
        assert sorted(r["slot"] for r in held) == list(range(len(held)))


def test_each_cut_is_the_weighted_median_of_its_cell(spark):
    points, axes = _points(spark.createDataFrame(made_up(2000), SCHEMA), ("source", "lang"))
    levels = fit_tree(points, axes, 8)
    assert [len(cuts) for cuts in levels] == [1, 2, 4]
    cells = {r["_id"]: r for r in place(points, axes, []).collect()}
    for depth, cuts in enumerate(levels):
        after = {r["_id"]: r["shard"] for r in place(points, axes, levels[:depth + 1]).collect()}
        before = {r["_id"]: r["shard"] for r in place(points, axes, levels[:depth]).collect()}
        for cut in cuts:
            inside = [i for i in before if before[i] == cut.cell]
            spread = [max(cells[i][a] for i in inside) - min(cells[i][a] for i in inside) for a in axes]
            whole = [max(c[a] for c in cells.values()) - min(c[a] for c in cells.values()) for a in axes]
            assert cut.axis == max(range(len(axes)), key=lambda n: spread[n] / whole[n])
            # In the order of the cut, the left half ends where half of the weight is reached.
            inside.sort(key=lambda i: (cells[i][axes[cut.axis]], cells[i]["_text"], i))
            left = [i for i in inside if after[i] == cut.cell]
            assert inside[:len(left)] == left
            weight = sum(cells[i]["_size"] for i in inside)
            ends = sum(cells[i]["_size"] for i in left)
            assert abs(ends - weight / 2) <= 0.01 * weight + max(cells[i]["_size"] for i in inside)


def test_copies_stay_together(spark, tmp_path):
    docs = [(i, f"text {i % 400} " * 9, f"s{i % 7}", "en") for i in range(2000)]
    homes = defaultdict(set)
    for r in write_shards(spark.createDataFrame(docs, SCHEMA), f"{tmp_path}/out", shards=4).collect():
        homes[r["text"]].add(r["shard"])
    assert all(len(h) == 1 for h in homes.values())


def test_target_size_sets_the_number_of_shards(spark, tmp_path):
    docs = spark.createDataFrame([(i, "a" * 99, "s", "en") for i in range(100)], SCHEMA)
    rows = write_shards(docs, f"{tmp_path}/out", target_bytes=2500).collect()
    assert sorted(len(held) for held in shards_of(rows).values()) == [25] * 4


def test_odd_rows(spark, tmp_path):
    odd = [(1, None, None, None), (None, "", "s", "en"), (None, "", "s", "en"), (2, "é", None, "x"), (2, "é", None, "x"),
           (3, "long " * 200000, "s", "de")]
    frame = spark.createDataFrame(odd, SCHEMA).selectExpr("*", "'old' AS shard", "0.5 AS slot", "1 AS bar")
    written = write_shards(frame, f"{tmp_path}/out", shards=4)
    assert Counter(tuple(r)[:4] for r in written.collect()) == Counter(odd)
    for held in shards_of(written.collect()).values():
        assert sorted(r["slot"] for r in held) == list(range(len(held)))
    sizes = {r[0]: r[1] for r in written.select("doc_id", text_bytes(written["text"])).collect()}
    assert (sizes[1], sizes[2], sizes[3]) == (1, 3, 1000001)
    assert write_shards(frame.limit(0), f"{tmp_path}/none").count() == 0


def test_query_reads_back_whole_texts(spark, sf001):
    from skyfold.llm.shard_tree import sharded_documents
    texts = {r[0]: (r[1] or "").encode() for r in
             spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    rows = sharded_documents(spark, sf001).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert len(rows) == len(texts) and {r["shard"] for r in rows} == set(range(16))
