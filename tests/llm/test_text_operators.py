"""Operators over documents against plain brute-force versions; all texts are made up for the tests."""

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from skyfold.llm.decontaminate import find_benchmark_text
from skyfold.llm.mixing import mix_sources, take_mix
from skyfold.llm.near_duplicates import connected_components, link_buckets, near_duplicates, signatures, weighted_shingles
from skyfold.llm.token_files import tokenize_documents
from skyfold.llm.toxicity import fit_toxicity, score_toxicity
from skyfold.llm.words import split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def some_text(rng, n, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def table(spark, texts, extra=False):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, times string")
    return df if extra else df.drop("times")


ODD = [None, "", " \n", "!!! ???", "One", "one two three four", "Élan vital, ÉLAN vital", "nul\0byte x", "tab\there"]


def test_words_are_split_and_hashed_like_the_pattern():
    texts = [*ODD, "a" * 3000, "mixed CASE 123abc-d"]
    found = split_words(pa.array(texts))
    assert [found.text(a, b) for a, b in zip(found.rows[:-1], found.rows[1:])] == [words(t) for t in texts]
    by_word = defaultdict(set)
    for word, h in zip((w for t in texts for w in words(t)), found.hashes.tolist()):
        by_word[word].add(h)
    assert all(len(h) == 1 for h in by_word.values()) and len(set.union(*by_word.values())) == len(by_word)


def test_benchmark_windows_match_brute_force(spark):
    rng = random.Random(3)
    items = [(1, some_text(rng, 30, 50)), (2, some_text(rng, 10, 50)), (3, "one two"), (10, some_text(rng, 7)), (4, None),
             (5, "!!"), (6, some_text(rng, 12))]
    items += [(7, items[0][1]), items[1]]
    texts = [*ODD, *(some_text(rng, 40, 50) for _ in range(5))]
    for _, item in items:
        w = (item or "").split()
        texts += [f"{some_text(rng, 20)} {item} {some_text(rng, 5)}", " ".join(w[1:]), f"{item}. {item}", " ".join(w[:9])]
    windows, lengths = defaultdict(set), set()
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        lengths |= {n} - {0}
        for a in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[a:a + n])].add(str(item))
    expected = {}
    for doc, text in enumerate(texts):
        w, hit, from_items = words(text), set(), set()
        for n in lengths:
            for a in range(len(w) - n + 1):
                if found := windows.get(tuple(w[a:a + n])):
                    hit |= set(range(a, a + n))
                    from_items |= found
        expected[doc] = (len(w), len(hit), sorted(from_items))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_text(table(spark, texts, extra=True), bench)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got.collect()} == expected
    assert find_benchmark_text(table(spark, texts), bench.limit(0)).where("n_hit > 0").count() == 0
    assert find_benchmark_text(table(spark, texts).limit(0), bench).count() == 0


def test_signatures_estimate_similarity():
    rng = random.Random(5)
    base = some_text(rng, 600, 10**6).split()
    texts = [" ".join(base)] + [" ".join(base[k:] + some_text(rng, k, 10**6).split()) for k in (30, 100, 300)]
    found = signatures(*weighted_shingles(split_words(pa.array(texts))), len(texts))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    for k in range(1, 4):
        similarity = len(sets[0] & sets[k]) / len(sets[0] | sets[k])
        assert abs((found[0] == found[k]).mean() - similarity) < 0.12


def test_near_duplicates_share_a_class(spark):
    rng = random.Random(7)
    base, other = some_text(rng, 400, 10**6), some_text(rng, 400, 10**6)
    near = [base.replace(base.split()[k], "changed", 1) for k in (5, 200, 390)]
    shared = [f"{some_text(rng, 300, 10**6)} {' '.join(other.split()[:60])}" for _ in range(10)]
    texts = [base, *near, base, other, *shared, *ODD, "", "!!! ???", "ONE"]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(table(spark, texts, extra=True)).collect()}
    assert [got[i] for i in range(5)] == [0] * 5
    assert [got[i] for i in range(5, 16)] == list(range(5, 16))
    first = 16
    assert got[first + 9] == got[first + 1] == first + 1 and got[first + 10] == got[first + 3] == first + 3
    assert got[first] == first and got[first + 11] == got[first + 4]
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


def edited(rng, text, changes):
    """``text`` with that many words changed, at least five apart."""
    words = text.split()
    for k in rng.sample(range(len(words) // 5), changes):
        words[5 * k] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def classes(texts, similarity=0.8):
    """Smallest index of each text's class by comparing all pairs of sets."""
    sets = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} for w in map(words, texts)]
    found = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if found[a] != found[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((found[a], found[b]))
                found = [low if c == high else c for c in found]
    return found


def found_classes(spark, texts):
    return [r["class_id"] for r in near_duplicates(table(spark, texts)).orderBy("doc_id").collect()]


def test_every_possible_partner_is_tried(spark):
    rng, texts = random.Random(17), []
    for _ in range(40):
        base = some_text(rng, 300, 10**6)
        texts += [edited(rng, base, rng.randrange(2, 8)) for _ in range(8)]
    assert found_classes(spark, texts) == classes(texts)


def test_texts_behind_others_keep_their_partners():
    def share(*parts):
        return np.repeat(np.array([k for k, _ in parts], np.uint8), [n for _, n in parts]).tobytes()

    # The third is 70% like the second but only 66% like the first, behind which the second stands.
    first, second, third = share((1, 256)), share((1, 246), (2, 10)), share((3, 76), (1, 170), (2, 10))
    rows = pa.RecordBatch.from_pydict({"bucket": [1] * 3, "part": [0] * 3, "parts": [1] * 3, "doc_id": [1, 2, 3],
                                       "signature": [first, second, third], "behind": [0.0] * 3, "weight": [1.0] * 3})
    links = [tuple(x.values()) for b in link_buckets(iter([rows]), 0.8) for x in b.select(["a", "b"]).to_pylist()]
    assert set(links) == {(2, 1), (3, 1)}


def test_signatures_leave_doubtful_pairs_to_the_shingles():
    for share, sure in ((0.69, None), (0.72, False), (0.88, False), (0.92, True)):
        rows = pa.RecordBatch.from_pydict({
            "bucket": [1, 1], "part": [0, 0], "parts": [1, 1], "doc_id": [1, 2], "behind": [0.0] * 2, "weight": [1.0] * 2,
            "signature": [bytes(256), bytes(round(256 * share)) + b"x" * (256 - round(256 * share))]})
        found = [x for b in link_buckets(iter([rows]), 0.8) for x in b["sure"].to_pylist()]
        assert found == [sure] * (sure is not None)


def test_repeated_text_is_a_near_duplicate(spark):
    texts = [some_text(random.Random(k), 120, 10**6) for k in range(12)]
    assert found_classes(spark, [*texts, *(" ".join([t] * 60) for t in texts)]) == [*range(12)] * 2


@pytest.mark.parametrize("part", [3, 20_000])
def test_large_groups_find_the_links_of_small_ones(spark, monkeypatch, part):
    monkeypatch.setattr("skyfold.llm.near_duplicates.PART", part)
    rng, texts = random.Random(19), []
    for _ in range(6):
        base = some_text(rng, 300, 10**6)
        copies = [edited(rng, base, 1) for _ in range(12)]
        texts += [*copies, *(edited(rng, rng.choice(copies), rng.randrange(4, 8)) for _ in range(12))]
    assert found_classes(spark, texts) == classes(texts)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000), 60)
    edges = [*zip(chain, chain[1:]), *((2000, k) for k in range(2001, 2100)), (5000, 5000)]
    got = {r["doc_id"]: r["class_id"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: min(chain) for k in chain if k != min(chain)} | {k: 2000 for k in range(2001, 2100)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(11)
    docs = table(spark, [*ODD, *(some_text(rng, rng.randrange(1, 40)) for _ in range(900))], extra=True)
    mixed = mix_sources(docs)
    rows = mixed.collect()
    sizes = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in docs.collect()}
    assert all(r["size"] == sizes[r["doc_id"]] and 0 <= r["times"] <= 2 for r in rows) and len(rows) == len(sizes)
    total, names = sum(sizes.values()), sorted({r["source"] for r in rows} - {None}) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    limit = {r["source"]: 2 * r["source_size"] for r in rows}
    target, left, open_sources = {}, 1.5 * total, set(names)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if limit[s] < level * weight[s]}
        for s in over or open_sources:
            target[s] = limit[s] if over else level * weight[s]
            left -= target[s] if over else 0
        open_sources -= over or open_sources
    for s in names:
        own = [r for r in rows if r["source"] == s]
        assert own[0]["target"] == pytest.approx(target[s])
        assert abs(sum(r["times"] * r["size"] for r in own) - target[s]) <= 40
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(again, key=lambda r: r["doc_id"]) == sorted(rows, key=lambda r: r["doc_id"])
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in taken.groupBy("doc_id").count().collect()}
    assert counts == {r["doc_id"]: r["times"] for r in rows if r["times"]}
    assert mix_sources(docs.limit(0)).count() == 0


def test_token_files_return_every_token(spark, tmp_path):
    letters = {c: k for k, c in enumerate("[]abcdefghijklmnopqrstuvwxyzé0123456789!?,.\0")}
    tokenizer = Tokenizer(models.BPE(vocab=letters, merges=[], unk_token="["))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    tokenizer.save(file := str(tmp_path / "letters.json"))
    texts = [*ODD, "word " * 5000, *(some_text(random.Random(k), 50) for k in range(40))]
    docs = table(spark, texts, extra=True).repartition(7)
    got = sorted(tuple(r) for r in tokenize_documents(docs, file, end_id=1).collect())
    expected, start = [], 0
    for doc, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected
    assert tokenize_documents(docs.limit(0), file).count() == 0


def test_toxicity_finds_unseen_misspellings(spark):
    rng = random.Random(13)
    insults = ["blockhead", "numbskull", "dunderhead"]
    texts, labels = [], []
    for k in range(400):
        text = some_text(rng, 30, 300).split()
        if k % 4 == 0:
            text[3], text[17] = rng.choice(insults), rng.choice(insults)
        texts.append(" ".join(text))
        labels.append((k, int(k % 4 == 0)))
    docs = table(spark, texts, extra=True)
    known = spark.createDataFrame([*labels, (5000, 1), (None, 0), (7, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, known)
    clean = [some_text(rng, 30, 300) for _ in range(20)]
    misspelt = [f"{c} blokhead numbskul dunderhed" for c in clean]
    scores = [r["score"] for r in score_toxicity(table(spark, [*clean, *misspelt, *ODD]), model).orderBy("doc_id").collect()]
    assert np.mean(scores[20:40]) > np.mean(scores[:20]) + 0.3 and all(0 <= s <= 1 for s in scores)
    assert scores[40] == scores[41] == scores[42]
    alone = fit_toxicity(docs, known.limit(0))
    assert score_toxicity(docs.where(F.col("doc_id") < 3), alone).where("score = 0.5").count() == 3
