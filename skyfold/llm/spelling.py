"""Spelling variants: rare words one letter away from a much more frequent one.

Words that differ in one letter have nearly the same letter counts: the squared
distance of their count vectors is at most two.  One matrix product gives the
distances between all words of two blocks, and the few close pairs are then
compared letter by letter.  Words are blocked by how many letters of each of
four groups they have, so by length too; one edit leads to the same or a
neighbouring block, and all others are never compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.tables import stored

# Letters are A-Z, a-z and U+00C0 to U+00FF, which Latin-1 writes as one byte each.
LETTER = "[A-Za-zÀ-ÿ]"
WORD = re.compile(f"{LETTER}+")
LATIN = "ISO-8859-1"
LETTERS = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
GROUPS = 4

MIN_LETTERS = 7
MIN_OCCURRENCES = 2
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 10

# Words counted in a task before their counts are passed on.
HELD_WORDS = 200_000
# Letters in a tile, the part of a block that is compared at once, and words of it per matrix product.
TILE_LETTERS = 1 << 15
STRIP_WORDS = 256

NEAR_SCHEMA = "code binary, n_near bigint, near_n bigint, near binary"
_NEAR_ARROW = pa.schema([("code", pa.binary()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.binary())])


def ascii_lower(text: str) -> str:
    """``text`` with only A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _count(min_letters: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word = re.compile(f"{LETTER}{{{min_letters},}}")
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])
    for batch in batches:
        for text in batch[0]:
            counts.update(map(re.Match.group, word.finditer(ascii_lower(text.as_py() or ""))))
            if len(counts) > HELD_WORDS:
                yield counted()
                counts.clear()
    if counts:
        yield counted()


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = 1) -> DataFrame:
    """How often each word of ``min_letters`` or more occurs in the whole texts of ``docs``; null texts have no words."""
    found = docs.select(F.col(text).cast("string")).mapInArrow(partial(_count, min_letters), "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _letter_counts(words: np.ndarray) -> np.ndarray:
    """Letter counts of equally long words, one row each; some rare letters share a column.

    Counts end at 255, which brings no two words further apart and keeps sums of squares exact.
    """
    n = len(words)
    cells = (words & 31) + (np.arange(n) * 32)[:, None]
    return np.minimum(np.bincount(cells.ravel(), minlength=n * 32), 255).reshape(n, 32).astype(np.float32)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which pairs of words (row by row) differ by one letter; ``long`` may have one letter more."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(axis=1) == 1
    start, end = short != long[:, :size], short != long[:, 1:]
    same_start = np.where(start.any(axis=1), start.argmax(axis=1), size)
    same_end = np.where(end.any(axis=1), end[:, ::-1].argmax(axis=1), size)
    return same_start + same_end >= size


def near_pairs(left: np.ndarray, right: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` (bytes of words) that differ by one edit.

    ``right`` words are as long as ``left`` ones or one letter longer.  With
    ``same``, both are one tile, and each pair is given once.
    """
    counts, others = _letter_counts(left), _letter_counts(right)
    # With the squares as two more columns, the product is 2 less the squared distance.
    counts = np.column_stack([2 * counts, 2 - (counts ** 2).sum(axis=1), np.ones(len(left), np.float32)])
    others = np.column_stack([others, np.ones(len(right), np.float32), -(others ** 2).sum(axis=1)])
    found = []
    for start in range(0, len(left), STRIP_WORDS):
        close = counts[start:start + STRIP_WORDS] @ others.T >= 0
        i, j = np.divmod(np.flatnonzero(close), len(right))
        i += start
        if same:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), 1 << 18):
            a, b = i[at:at + (1 << 18)], j[at:at + (1 << 18)]
            near = _one_edit(left[a], right[b])
            found.append((a[near], b[near]))
    return tuple(np.concatenate(side) if found else np.zeros(0, np.int64) for side in zip(*found or [((), ())]))


def _best(word: np.ndarray, near: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its near words' number, and the most frequent of them, the first one if several are."""
    order = np.lexsort((near, -n[near], word))
    words, first, counts = np.unique(word[order], return_index=True, return_counts=True)
    return words, counts, near[order][first]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words between the two tiles of each row, summed up per word and tile."""
    for batch in batches:
        for row in range(batch.num_rows):
            same = batch["same"][row].as_py()
            codes = [batch[c][row].values for c in ("codes", "other_codes")]
            n = [batch[c][row].values.to_numpy() for c in ("counts", "other_counts")]
            sides = [np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(c), -1) for c in codes]
            i, j = near_pairs(*sides, same)
            if same:
                i, j = np.concatenate([i, j]), np.concatenate([j, i])
            for here, there, words, near in ((0, 1, i, j), (1, 0, j, i))[:1 if same else 2]:
                if len(words):
                    word, number, best = _best(words, near, n[there])
                    yield pa.RecordBatch.from_arrays(
                        [codes[here].take(pa.array(word)), pa.array(number), pa.array(n[there][best]),
                         codes[there].take(pa.array(best))], schema=_NEAR_ARROW)


def _tiles(words: DataFrame) -> DataFrame:
    """Words of each block in tiles of bounded size: ``block``, ``tile``, and their codes in order with counts."""
    groups = ["".join(letter for letter in LETTERS if ord(letter) % GROUPS == g) for g in range(GROUPS)]
    block = F.array(*[F.length("word") - F.length(F.translate("word", letters, "")) for letters in groups])
    blocked = words.select(F.encode("word", LATIN).alias("code"), "n", block.alias("block"), F.length("word").alias("size"))
    parts = stored(blocked.groupBy("block").agg(F.ceil(F.sum("size") / TILE_LETTERS).alias("parts"))
                   .withColumnRenamed("block", "_block"), "word-blocks")
    tile = F.pmod(F.xxhash64("code"), F.col("parts"))
    tiled = blocked.join(parts, F.col("block") == F.col("_block")).withColumn("tile", tile)
    return (tiled.groupBy("block", "tile").agg(F.sort_array(F.collect_list(F.struct("code", "n"))).alias("words"))
            .select("block", "tile", F.col("words.code").alias("codes"), F.col("words.n").alias("counts")))


def _neighbours(block):
    """The block itself, those with one letter more, and one of each two that one replaced letter joins."""
    def moved(up, down=None):
        return F.array(*[block[g] + int(g == up) - int(g == down) for g in range(GROUPS)])
    more = [moved(g) for g in range(GROUPS)]
    replaced = [moved(a, b) for a in range(GROUPS) for b in range(a)]
    return F.array(block, *more, *replaced)


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (word, n) with near ones: their number, and the most frequent one.

    Words are near if one inserted, deleted or replaced letter makes them
    equal.  Of equally frequent near words the first in code-point order is given.
    """
    tiles = stored(_tiles(words), "word-tiles")
    ids = tiles.select("block", "tile")
    right = ids.select(F.col("block").alias("other_block"), F.col("tile").alias("other_tile"))
    left = ids.withColumn("near_block", F.explode(_neighbours(F.col("block"))))
    same_block = F.col("block") == F.col("other_block")
    pairs = left.join(right, F.col("near_block") == F.col("other_block")).where(
        ~same_block | (F.col("tile") <= F.col("other_tile"))).drop("near_block")
    others = tiles.toDF("other_block", "other_tile", "other_codes", "other_counts")
    compared = (pairs.join(tiles, ["block", "tile"]).join(others, ["other_block", "other_tile"])
                .select("codes", "counts", "other_codes", "other_counts",
                        (same_block & (F.col("tile") == F.col("other_tile"))).alias("same"))
                .mapInArrow(_compare, NEAR_SCHEMA))
    best = compared.groupBy("code").agg(F.sum("n_near").alias("n_near"),
                                        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    return best.select(F.decode("code", LATIN).alias("word"), "n_near",
                       F.decode("best.near", LATIN).alias("near"), (-F.col("best.less")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word of ``forms`` (word, form) leads to.

    A form is ten times as frequent as its word, so chains are short.  Each
    pass doubles the steps taken, until no root has a form of its own.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        further = roots.join(ahead, F.col("root") == F.col("_word"))
        if further.isEmpty():
            return roots
        roots = stored(roots.join(ahead, F.col("root") == F.col("_word"), "left")
                       .select("word", F.coalesce("_root", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words of ``docs`` with the form that each may be a misspelling of.

    Words are runs of letters, A-Z in lower case, of at least ``MIN_LETTERS``
    letters that occur ``MIN_OCCURRENCES`` times.  ``form`` is the most frequent
    word one edit away, if it is ``FORM_RATIO`` times as frequent as the word
    itself, else null; ``root`` is where forms of forms end, the word itself if
    it has none.  ``n`` and ``form_n`` are occurrences, ``n_near`` the number of
    words one edit away.

    Null and empty texts have no words, repeated rows count again, and other
    columns are left out.  A table without such words gives no rows.
    """
    counts = word_counts(docs, text, MIN_LETTERS).where(F.col("n") >= MIN_OCCURRENCES)
    words = stored(counts, "word-counts")
    near = near_words(words).withColumnRenamed("word", "_word")
    has_form = F.col("near_n") >= F.col("n") * FORM_RATIO
    formed = stored(words.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("near")).alias("form"),
        F.when(has_form, F.col("near_n")).alias("form_n")), "word-forms")
    roots = _roots(formed.where("form is not null")).withColumnRenamed("word", "_word")
    return formed.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
