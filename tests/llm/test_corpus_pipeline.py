"""The corpus pipeline over made-up documents, stage by stage and as a whole."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone window garden light morning paper silver quiet harbour meadow lantern copper ribbon winter".split()
# Made-up insults stand for toxic text.
BAD = "grubber snotling muckhead foulbrain".split()


def sentences(rng, words, n=60):
    return " ".join(rng.choice(words) + rng.choice(["", "s", "ed"]) for _ in range(n)) + "."


def folder_of(spark, path, docs, labels, items):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


def test_every_stage_takes_effect(spark, tmp_path, tokenizer):
    rng = random.Random(4)
    texts = [sentences(rng, WORDS + BAD * 3 if n % 10 == 0 else WORDS) for n in range(300)]
    passage = sentences(rng, WORDS, 20)
    texts[1] = texts[2]
    texts[3] += " " + passage
    docs = [(n, t, "en", f"s{n % 3}", len(t)) for n, t in enumerate(texts)]
    docs += [docs[5], (900, None, None, None, None), (901, "", "en", None, 0), (None, texts[6] + " more", "en", "s1", 9)]
    path = folder_of(spark, f"{tmp_path}/in", docs, [(n, 1, int(n % 10 == 0)) for n in range(300)], [("q", passage)])
    kept, table = [], spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, table, path).write.parquet(f"{tmp_path}/{name}")
        table = spark.read.parquet(f"{tmp_path}/{name}")
        assert table.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append([r["doc_id"] for r in table.collect()])
    clean, distinct, uncontaminated, mixed = kept
    toxic = set(range(0, 300, 10))
    assert len(toxic & set(clean)) <= 3 and len(set(range(300)) - toxic - set(clean)) <= 3
    assert {1, 2} & set(distinct) == {1} and distinct.count(5) == 1 and {900, 901, None} <= set(distinct)
    assert set(distinct) - set(uncontaminated) == {3}
    assert set(mixed) <= set(uncontaminated)
    assert corpus_pipeline.run(spark, path).count() == len(mixed)


def test_rows_of_one_id_with_different_texts_stay(spark, tmp_path):
    rng = random.Random(5)
    one, other = sentences(rng, WORDS), sentences(rng, BAD)
    docs = spark.createDataFrame([(1, one, "en", "s", 1), (1, one, "en", "s", 1), (1, other, "en", "s", 2)], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(r["text"] for r in kept) == sorted([one, other])


def test_empty_tables(spark, tmp_path, tokenizer):
    assert corpus_pipeline.run(spark, folder_of(spark, f"{tmp_path}/in", [], [], [])).count() == 0
