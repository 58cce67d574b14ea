"""Toxicity scores from subword bags.

A word is the mean of the vectors of its character n-grams, a text the mean of
its words, and a linear softmax turns that into a probability.  Vectors and
softmax are trained together in numpy.  An unseen misspelling of an insult
shares most n-grams with the spellings seen in training and so scores like them.

Training uses a bounded sample of labelled documents on the driver.  Because
everything behind the n-gram vectors is linear, scoring needs only each n-gram
bucket's share of the final logit: a table of fixed size that goes to the tasks,
while the corpus is scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.words import Words, mix, powers, split_words, text_blocks

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
# Labelled documents of each class that the model is trained on, at most.
SAMPLE_PER_CLASS = 1500
# One document in so many is held out of training.
FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Share of each n-gram bucket in the logit, and the constant part."""

    shares: np.ndarray
    bias: float


def word_buckets(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of the ``chosen`` words, and the index in ``chosen`` of each one's word.

    N-grams are taken over the word's bytes with a mark at either end; the
    marked word itself counts as one more n-gram.
    """
    lengths = (words.ends - words.starts)[chosen] + 2
    first = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(chosen)), lengths)
    place = np.arange(len(owner)) - first[owner]
    data = words.data[np.minimum(words.starts[chosen][owner] + np.maximum(place - 1, 0), len(words.data) - 1)]
    data = np.where(place == 0, 1, np.where(place == lengths[owner] - 1, 2, data)).astype(np.uint64)
    buckets, owners = [mix(words.hashes[chosen]) % np.uint64(BUCKETS)], [np.arange(len(chosen))]
    for n in NGRAMS:
        if len(data) >= n:
            ends = np.flatnonzero(place[:len(place) - n + 1] + n <= lengths[owner[:len(place) - n + 1]])
            total = np.full(len(ends), n, dtype=np.uint64)
            for k, factor in enumerate(powers(n + 1)[1:]):
                total += data[ends + k] * factor
            buckets.append(mix(total) % np.uint64(BUCKETS))
            owners.append(owner[ends])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def _means(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Mean of each row's values; 0 for a row without any."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return (sums[rows[1:]] - sums[rows[:-1]]) / np.maximum(np.diff(rows), 1)


def text_logits(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Logit of each text; a text without words has the model's constant part."""
    words = split_words(texts)
    if not len(words.hashes):
        return np.full(len(texts), model.bias)
    _, chosen, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    buckets, owners = word_buckets(words, chosen)
    word_shares = np.bincount(owners, model.shares[buckets]) / np.bincount(owners)
    return _means(word_shares[which], words.rows) + model.bias


def text_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text as buckets and their weights in its mean."""
    words = split_words(texts)
    found = []
    for first, last in zip(words.rows[:-1], words.rows[1:]):
        if first == last:
            found.append((np.zeros(0, np.int64), np.zeros(0)))
            continue
        hashes, chosen, counts = np.unique(words.hashes[first:last], return_index=True, return_counts=True)
        buckets, owners = word_buckets(words, chosen + first)
        weight = (counts / (last - first) / np.bincount(owners, minlength=len(hashes)))[owners]
        ids, at = np.unique(buckets, return_inverse=True)
        found.append((ids, np.bincount(at, weight)))
    return found


def train(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, positive_share: float,
          epochs: int = 10, rate: float = 0.5, seed: int = 0) -> ToxicityModel:
    """Train n-gram vectors and softmax together by AdaGrad on one document at a time.

    The classes weigh the same in training; the constant part is then set for
    ``positive_share``, their real proportion.  Without documents of both
    classes every text scores that proportion.
    """
    odds = float(np.log(positive_share) - np.log1p(-positive_share))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS), odds)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    softmax, bias = rng.uniform(-1, 1, (DIMENSIONS, 2)), np.zeros(2)
    seen_vectors, seen_softmax, seen_bias = np.full(BUCKETS, 1e-8), np.full((DIMENSIONS, 2), 1e-8), np.full(2, 1e-8)
    class_weight = len(labels) / (2 * np.bincount(labels, minlength=2))
    for _ in range(epochs):
        for row in rng.permutation(len(labels)):
            ids, weights = features[row]
            if not len(ids):
                continue
            weights = weights.astype(float)
            mean = weights @ vectors[ids]
            logits = mean @ softmax + bias
            chance = np.exp(logits - logits.max())
            slope = chance / chance.sum()
            slope[labels[row]] -= 1
            slope *= class_weight[labels[row]]
            down = softmax @ slope
            step = np.outer(mean, slope)
            seen_vectors[ids] += weights ** 2 * (down @ down)
            vectors[ids] -= rate * (weights / np.sqrt(seen_vectors[ids]))[:, None] * down
            seen_softmax += step ** 2
            softmax -= rate * step / np.sqrt(seen_softmax)
            seen_bias += slope ** 2
            bias -= rate * slope / np.sqrt(seen_bias)
    toward = softmax[:, 1] - softmax[:, 0]
    return ToxicityModel(vectors @ toward, float(bias[1] - bias[0]) + odds)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of training; null ids are."""
    text = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))
    return F.crc32(text) % FOLDS == 0


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``sample`` labelled documents of each class, picked by a hash of their ids.

    ``labels`` has doc_id and toxic; null labels and ids are left out, and so
    are held-out documents.  A document with both labels counts with each.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out())
             .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic")).distinct())
    counts = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    picked = [known.where(F.col("_toxic") == c).orderBy(F.xxhash64("_id"), "_id").limit(sample) for c in (0, 1)]
    texts = documents.select("doc_id", "text").join(picked[0].union(picked[1]), F.col("doc_id") == F.col("_id"))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_blocks(batch["text"]):
                part = batch.slice(start, stop - start)
                found = text_features(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["_id"].cast(pa.int64()), part["_toxic"], pa.array([i.astype(np.int32) for i, _ in found]),
                     pa.array([w.astype(np.float32) for _, w in found])], ["id", "toxic", "buckets", "weights"])

    bags = texts.mapInArrow(featurise, "id long, toxic int, buckets array<int>, weights array<float>").toArrow()
    # The bags are most of the driver's memory here: they stay where they arrived, and only their order is sorted.
    views = [(i.values.to_numpy(), w.values.to_numpy()) for i, w in zip(bags["buckets"], bags["weights"])]
    order = pc.sort_indices(bags.select(["id", "toxic"]), [("id", "ascending"), ("toxic", "ascending")]).to_pylist()
    return train([views[row] for row in order], bags["toxic"].to_numpy()[order].astype(np.int64), share)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; only ids and texts are read, and whole texts count.

    Null and empty texts, and texts without words, get the score of an unknown text.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [text_logits(batch["text"].slice(a, b - a), model) for a, b in text_blocks(batch["text"])]
            if logits:
                scores = 1 / (1 + np.exp(-np.clip(np.concatenate(logits), -500, 500)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_toxicity(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
