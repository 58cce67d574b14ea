"""Find benchmark passages in a corpus by a prefix-filtered set join.

A benchmark item is covered by windows of ten consecutive words.  A document
that holds a window holds all its shingles (runs of five words), so one of them
is enough to find it: the one that is rarest in the corpus.  These few *anchors*
are what the documents are joined on; common phrases never enter the join.

1. Count how often each shingle of the benchmark occurs in the documents.
2. Per window keep the rarest shingle as its anchor.
3. Join the documents' anchors with the items'.  Both sides carry the words
   around the anchor, as many as a window can reach, and the join verifies by
   comparing them word for word that a whole window fits.

The documents are scanned where they lie.  A Bloom filter of bounded size tells
a task which shingles can matter, so only those leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.tables import stored
from skyfold.llm.token_filter import TokenFilter, token_filter
from skyfold.llm.words import Words, shingle_hashes, split_words, text_blocks

WINDOW, SHINGLE = 10, 5
REACH = WINDOW - SHINGLE

_CONTEXT = "before array<string>, core string, after array<string>"


def _context(words: Words, row: int, first: int, size: int) -> dict:
    """The shingle at word ``first`` and the words a window can reach around it, nearest first."""
    start, end = max(words.rows[row], first - REACH), min(words.rows[row + 1], first + size + REACH)
    return {"before": words.text(start, first)[::-1], "core": " ".join(words.text(first, first + size)),
            "after": words.text(first + size, end)}


def item_shingles(benchmark: DataFrame) -> DataFrame:
    """Every shingle of every distinct item with its place and surroundings.

    An item of fewer words than a shingle is one shingle of its own length.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch["text"]):
                part = batch.slice(a, b - a)
                words, rows = split_words(part["text"]), []
                hashed = {size: shingle_hashes(words, size)[0].view(np.int64) for size in range(1, SHINGLE + 1)}
                for row, (key, item) in enumerate(zip(part["item_key"].to_pylist(), part["item_id"].to_pylist())):
                    first, last = int(words.rows[row]), int(words.rows[row + 1])
                    size = min(SHINGLE, last - first)
                    rows += [{"item_key": key, "item_id": item, "place": at - first, "size": size, "n": last - first,
                              "token": int(hashed[size][at])} | _context(words, row, at, size)
                             for at in range(first, last - size + 1) if size]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("item_key", pa.int64()), ("item_id", pa.string()), ("place", pa.int32()), ("size", pa.int32()), ("n", pa.int32()),
                    ("token", pa.int64()), ("before", pa.list_(pa.string())), ("core", pa.string()),
                    ("after", pa.list_(pa.string()))]))

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    return items.withColumn("item_key", F.xxhash64("item_id", "text")).mapInArrow(
        split, f"item_key long, item_id string, place int, size int, n int, token long, {_CONTEXT}")


def _matches(words: Words, sizes: list[int], wanted: TokenFilter) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per shingle size the words at which a shingle may be wanted, and their tokens."""
    for size in sizes:
        tokens, within = shingle_hashes(words, size)
        at = np.flatnonzero(within)
        at = at[wanted.possible(tokens[at])]
        yield size, at, tokens[at].view(np.int64)


def shingle_counts(documents: DataFrame, sizes: list[int], wanted: TokenFilter) -> DataFrame:
    """Occurrences in all documents of the tokens in ``wanted``, counted in the tasks first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens for a, b in text_blocks(batch["text"])
                     for _, _, tokens in _matches(split_words(batch["text"].slice(a, b - a)), sizes, wanted)]
            if found:
                tokens, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts)], ["token", "seen"])

    return (documents.select("text").mapInArrow(count, "token long, seen long")
            .groupBy("token").agg(F.sum("seen").alias("seen")))


def document_anchors(documents: DataFrame, sizes: list[int], wanted: TokenFilter) -> DataFrame:
    """One row per document with its number of words and the anchors it may hold."""
    anchors = pa.list_(pa.struct([("token", pa.int64()), ("place", pa.int32()), ("before", pa.list_(pa.string())),
                                  ("core", pa.string()), ("after", pa.list_(pa.string()))]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch["text"]):
                part = batch.slice(a, b - a)
                words = split_words(part["text"])
                found: list[list[dict]] = [[] for _ in range(len(part))]
                for size, places, tokens in _matches(words, sizes, wanted):
                    rows = np.searchsorted(words.rows, places, side="right") - 1
                    for row, at, token in zip(rows.tolist(), places.tolist(), tokens.tolist()):
                        found[row].append({"token": token, "place": at - int(words.rows[row])}
                                          | _context(words, row, at, size))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array(np.diff(words.rows).astype(np.int64)),
                     pa.array(found, anchors)], ["doc_id", "text_key", "n_words", "anchors"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        scan, f"doc_id {kind}, text_key long, n_words long, anchors array<struct<token:long, place:int, "
              "before:array<string>, core:string, after:array<string>>>")


def _shared(ours: Column, theirs: Column) -> Column:
    """How many words two surroundings share, counted from the anchor on."""
    same = F.zip_with(ours, theirs, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return (F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1).cast("int")


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its words, those inside benchmark windows, and the items they come from.

    Columns: doc_id, n_words, n_hit, item_ids (sorted strings).  Items of fewer
    than ten words match as a whole; null texts and texts without words match
    nothing.  An item without an id counts for ``n_hit`` alone.  Rows with the
    same id and text are one document.  Only doc_id, text and item_id are read.
    """
    items = stored(item_shingles(benchmark), "benchmark")
    sizes = [row["size"] for row in items.select("size").distinct().orderBy("size").collect()]
    tokens = items.select("token").distinct()
    seen = shingle_counts(documents, sizes, token_filter(tokens)).join(tokens, "token", "left_semi")

    # A window starts at a place that leaves it enough words; a shorter item has one window, at its start.
    window = Window.partitionBy("item_key").orderBy("place").rowsBetween(0, REACH)
    rarest = F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "token", "place")).over(window)
    chosen = (items.join(seen, "token", "left").withColumn("_anchor", rarest)
              .where((F.col("place") == 0) | (F.col("place") <= F.col("n") - WINDOW))
              .select("item_key", F.col("_anchor.place").alias("place")).distinct())
    anchors = stored(items.join(chosen, ["item_key", "place"]).select(
        F.col("token").alias("_token"), F.col("core").alias("_core"), F.col("before").alias("_before"),
        F.col("after").alias("_after"), "size", F.least("n", F.lit(WINDOW)).alias("_needed"), "item_id"), "anchors")

    scanned = document_anchors(documents, sizes, token_filter(anchors.select(F.col("_token").alias("token")).distinct()))
    held = scanned.select("doc_id", "text_key", "n_words", F.explode_outer("anchors").alias("_held"))
    # Documents without an anchor join on a key of their own, so they don't meet in one task.
    key = F.coalesce("_held.token", F.xxhash64("doc_id", "text_key"))
    joined = held.join(anchors, (key == F.col("_token")) & (F.col("_held.core") == F.col("_core")), "left")
    left, right = _shared(F.col("_held.before"), F.col("_before")), _shared(F.col("_held.after"), F.col("_after"))
    place = F.col("_held.place")
    fits = left + F.col("size") + right >= F.col("_needed")
    span = F.when(fits, F.struct((place - left).alias("start"), (place + F.col("size") + right).alias("end")))

    def cover(at: Column, s: Column) -> Column:
        new = F.greatest(s["end"] - F.greatest(s["start"], at["end"]), F.lit(0))
        return F.struct((at["words"] + new).alias("words"), F.greatest(s["end"], at["end"]).alias("end"))

    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return (joined.groupBy("doc_id", "text_key", "n_words")
            .agg(F.sort_array(F.collect_set(span)).alias("spans"),
                 F.sort_array(F.collect_set(F.when(fits, F.col("item_id")))).alias("item_ids"))
            .select("doc_id", "n_words",
                    F.aggregate("spans", nothing, cover, lambda at: at["words"].cast("long")).alias("n_hit"), "item_ids"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text."""
    found = find_benchmark_text(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
