"""Spelling variants against a plain search; all texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from skyfold.llm import spelling
from skyfold.llm.spelling import near_pairs, near_words, spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts):
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    n = {w: k for w, k in found.items() if len(w) > 6 and k > 1}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 10 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def variants(docs):
    return {r["word"]: tuple(r)[1:] for r in spelling_variants(docs).collect()}


def made_up_texts(letters, words, seed):
    rng = random.Random(seed)
    known = ["".join(rng.choices(letters, k=rng.randint(6, 10))) for _ in range(words)]
    said = []
    for n, word in enumerate(known):
        said += [word] * int(300 / (n + 1) + 2)
        for _ in range(3):
            at = rng.randrange(len(word))
            said += [word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1:]] * 2
    rng.shuffle(said)
    return [" ".join(said[i:i + 60]) for i in range(0, len(said), 60)]


@pytest.mark.parametrize("letters", ["ab", "abcÀé", "etaoinsüß×"])
def test_same_as_a_plain_search(spark, letters, monkeypatch):
    # Small tiles and strips, so that blocks are cut up.
    monkeypatch.setattr(spelling, "TILE_LETTERS", 60)
    texts = made_up_texts(letters, 60, 4)
    assert variants(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)) == plain_variants(texts)


def test_forms_of_forms_lead_to_one_root(spark):
    words = {"weather": 1000, "weathers": 90, "weatherss": 8, "weathersss": 2, "climate": 5, "climatе": 9}
    docs = spark.createDataFrame([(f"{w.upper()}, " * n,) for w, n in words.items()], "text string")
    found = variants(docs)
    assert found["weatherss"] == ("weathers", "weather", 8, 2, 90)
    assert found["weathersss"][:2] == (None, "weathersss")
    assert found["climate"] == (None, "climate", 5, 0, None)


def test_near_pairs_of_random_words():
    rng = np.random.default_rng(0)
    for size, other in ((7, 7), (7, 8)):
        left, right = (rng.integers(97, 99, (600, s)).astype(np.uint8) for s in (size, other))
        got = set(zip(*[side.tolist() for side in near_pairs(left, right, False)]))
        assert got == {(i, j) for i, a in enumerate(left.tolist()) for j, b in enumerate(right.tolist()) if one_edit(a, b)}


def test_near_pairs_of_very_long_words():
    word = np.frombuffer(b"b" * 2647 + b"a" * 5294, np.uint8)
    for other, near in ((b"c", 1), (b"", 0)):
        longer = np.append(word, np.frombuffer(other or b"a", np.uint8))
        longer[:3] = longer[:3] if near else 99
        assert len(near_pairs(word[None], longer[None], False)[0]) == near


def test_only_long_words_are_counted(spark):
    docs = spark.createDataFrame([("Seventh sevenths sixths 1seventh,six-seventh",), (None,), ("SEVENTH",)], "text string")
    found = {r["word"]: r["n"] for r in word_counts(docs, min_letters=7).collect()}
    assert found == {"seventh": 4, "sevenths": 1}
    assert {r["word"] for r in word_counts(docs).collect()} == {*found, "sixths", "six"}


def test_odd_rows(spark):
    long = "x" * 70000
    rows = [(None,), ("",), ("1234 !?",), (f"{long} {long}",), (f"{long}y {long}y",), ("Straße-Straßen Straße Straßen",)]
    docs = spark.createDataFrame(rows, "text string").selectExpr("text", "1 AS word", "2 AS n", "3 AS block")
    assert variants(docs) == {long: (None, long, 2, 1, None), long + "y": (None, long + "y", 2, 1, None),
                              "straßen": (None, "straßen", 2, 0, None)}
    assert spelling_variants(docs.limit(0)).count() == 0
    assert near_words(spark.createDataFrame([], "word string, n long")).count() == 0
