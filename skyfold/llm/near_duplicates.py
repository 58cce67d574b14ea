"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is the weighted set of its five-word shingles.  Every shingle owns an
endless wall, as high as weights go and as long as ranks go, with random darts
in it that are the same for all documents.  A document sees the darts below its
weight of the shingle.  Each dart belongs to one coordinate of the signature,
which keeps the dart of lowest rank.  Two documents keep the same dart in a
coordinate with the probability of their weighted Jaccard similarity, and the
number of darts to throw depends on the signature's length, not on the document's.

Equal texts are one candidate.  Candidates that agree in a band of coordinates
meet in a bucket, where each is compared with those before it by whole
signatures.  Only comparisons that join two groups give a link, so the links of
a bucket grow with its documents, not with their pairs.  Large buckets are first
worked off in parts; what is left of these meets in pairs of blocks.  Where signatures leave open on which side of the threshold
documents lie, the shingles themselves decide between all documents of the
groups in question.  Connected components of the links are the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.tables import stored
from skyfold.llm.token_filter import token_filter
from skyfold.llm.words import Words, mix, powers, shingle_hashes, split_words, text_blocks

SHINGLE = 5
SIMILARITY = 0.8
COORDINATES, BANDS, BAND_ROWS = 256, 32, 6
# Each repetition of a shingle adds to its weight like this: 1 + 0.1 * log(count).
REPEAT_WEIGHT = 0.1
# Documents of a bucket that are compared in one go; larger buckets are worked off in parts.
PART = 20_000
# Documents of a block whose sets of shingles are held at once with those of another.
BLOCK = 500
# A document this similar to an earlier one of its bucket stands behind it.
SAME = 0.95

_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
# Darts in a cell of the wall follow a Poisson distribution of mean 1: chances of at most 0, 1, 2, ... darts.
_AT_MOST = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))


def weighted_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and weight of each distinct shingle; a shorter text is one shingle of all its words."""
    sizes, owner = np.diff(words.rows), np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    hashes, within = shingle_hashes(words, SHINGLE)
    rows, tokens = [owner[within]], [hashes[within]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(sizes == size)
        rows.append(short)
        tokens.append(shingle_hashes(words, size)[0][words.rows[short]] if len(short) else np.zeros(0, np.uint64))
    row, token = np.concatenate(rows), np.concatenate(tokens)
    _, first, count = np.unique(mix(token + row.astype(np.uint64) * _STEP), return_index=True, return_counts=True)
    return row[first], token[first], 1 + REPEAT_WEIGHT * np.log(count)


def signatures(rows: np.ndarray, tokens: np.ndarray, weights: np.ndarray, n_rows: int,
               length: int = COORDINATES) -> np.ndarray:
    """``n_rows`` x ``length`` darts of lowest rank; rows without elements keep the empty mark.

    The wall is cut into cells of weight 1 and rank 1.  A row reads as many
    ranks as give it about ``length * (log(length) + 2)`` darts, enough to reach
    every coordinate; rows with a gap read on.
    """
    found = np.full(n_rows * length, _EMPTY, dtype=np.uint64)
    total = np.bincount(rows, weights, minlength=n_rows)
    step = np.ceil(length * (log(length) + 2) / np.maximum(total, 1e-9)).astype(np.int64)
    start, open_rows = np.zeros(n_rows, dtype=np.int64), total > 0
    while open_rows.any():
        used = np.flatnonzero(open_rows[rows])
        for height in range(ceil(weights[used].max())):
            some = used[weights[used] > height]
            ranks = step[rows[some]]
            element = np.repeat(some, ranks)
            rank = np.arange(len(element)) - np.repeat(np.cumsum(ranks) - ranks, ranks) + start[rows[element]]
            cell = mix(tokens[element] + np.uint64((height + 1) * int(_STEP) % 2 ** 64) ^ mix(rank.astype(np.uint64) + _STEP))
            darts = np.searchsorted(_AT_MOST, (cell >> np.uint64(11)) / float(1 << 53))
            which = np.repeat(np.arange(len(cell)), darts)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(darts) - darts, darts)
            dart = mix(cell[which] + (nth + 1).astype(np.uint64) * _STEP)
            element, rank = element[which], rank[which].astype(np.uint64)
            hit = (dart & np.uint64(0xFFFF)) / 65536 < weights[element] - height
            dart, element, rank = dart[hit], element[hit], rank[hit]
            slot = rows[element] * length + ((dart >> np.uint64(48)) * np.uint64(length) >> np.uint64(16)).astype(np.int64)
            np.minimum.at(found, slot, rank << np.uint64(48) | dart & np.uint64(0xFFFFFFFFFFFF))
        start += step
        open_rows &= (found.reshape(n_rows, length) == _EMPTY).any(axis=1)
    return found.reshape(n_rows, length)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, a key of its text, the bands of its signature, one byte of each coordinate, and mean weight.

    Texts without words have no bands.
    """
    factors = powers(BAND_ROWS + 1)[1:]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch["text"]):
                part = batch.slice(a, b - a)
                rows, tokens, weights = weighted_shingles(split_words(part["text"]))
                found = signatures(rows, tokens, weights, len(part))
                mean = np.bincount(rows, weights, len(part)) / np.maximum(np.bincount(rows, minlength=len(part)), 1)
                empty = found[:, 0] == _EMPTY
                used = found[:, :BANDS * BAND_ROWS].reshape(len(part), BANDS, BAND_ROWS)
                bands = mix((mix(used) * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                bytes_ = (found >> np.uint64(8)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"],
                     pa.array([None if e else x for e, x in zip(empty, bands.view(np.int64))], pa.list_(pa.int64())),
                     pa.array([x.tobytes() for x in bytes_], pa.binary()), pa.array(mean)],
                    ["doc_id", "text_key", "bands", "signature", "weight"])

    keyed = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("text_key"), "text")
    return keyed.mapInArrow(sketch, "doc_id long, text_key string, bands array<long>, signature binary, weight double")


def open_range(weight: float, similarity: float) -> tuple[float, float]:
    """Estimates between which two sets may lie on either side of ``similarity``.

    Signatures estimate the similarity of weighted sets.  With ``weight`` a
    shingle on average, repeats move it from that of plain sets by no more than
    to these bounds; four standard errors of the estimate come on top.
    """
    shared, repeats = similarity / (1 + similarity), (weight - 1) / 2
    low, high = shared / (weight - shared), (shared + repeats) / (1 + repeats - shared)
    return low - 4 * (low * (1 - low) / COORDINATES) ** 0.5, high + 4 * (high * (1 - high) / COORDINATES) ** 0.5


def link_buckets(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links inside buckets, whose rows follow each other; also those that other parts of a bucket must still meet.

    A row with ``b`` links documents ``a`` and ``b``, surely or possibly similar
    ones.  Each document has one link to every group it joins, so documents that
    may be similar are always connected.  A row without ``b`` says that ``a``
    stands for a group of its part of ``bucket``, whose signatures differ from
    its own in at most a share ``behind`` of the coordinates.  That share is a
    metric, so whatever is similar to a document behind another comes as close
    to that other one as the threshold less ``behind``.  ``weight`` is the
    largest in the group.
    """
    current, ids = None, []
    seen = np.zeros(16, [("signature", np.uint8, COORDINATES), ("sure", np.int64), ("possible", np.int64),
                          ("behind", float), ("weight", float), ("low", float), ("high", float)])
    out: list[tuple[int, int, int | None, bool, float, float]] = []

    def table() -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * 6
        out.clear()
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["bucket", "a", "b", "sure", "behind", "weight"])

    def end_part() -> None:
        if ids and current[2] > 1:
            out.extend((current[0], doc_id, None, False, behind, weight)
                       for doc_id, behind, weight in zip(ids, seen["behind"].tolist(), seen["weight"].tolist()))

    for batch in batches:
        for bucket, part, parts, doc_id, signature, behind, weight in zip(*(batch[c].to_pylist() for c in (
                "bucket", "part", "parts", "doc_id", "signature", "behind", "weight"))):
            own, (low, high) = np.frombuffer(signature, np.uint8), open_range(weight, similarity)
            if (bucket, part, parts) != current:
                end_part()
                current, ids = (bucket, part, parts), []
            n, distance = len(ids), 1.0
            known, group = seen[:n], {"sure": n, "possible": n}
            if n:
                # Different darts share a byte once in 256 times.
                alike = ((known["signature"] == own).mean(axis=1) - 1 / 256) / (1 - 1 / 256)
                best = int(alike.argmax())
                distance = 1 - alike[best] + behind
                near = np.flatnonzero(alike >= np.minimum(known["low"], low) - known["behind"] - behind)
                surely = near[alike[near] >= np.maximum(known["high"][near], high)]
                linked = known["possible"][surely]
                for kind, some in (("sure", surely), ("possible", near)):
                    if len(some):
                        joined, first = np.unique(known[kind][some], return_index=True)
                        out += [(bucket, doc_id, ids[some[k]], kind == "sure", 0.0, 0.0) for g, k in zip(joined, first)
                                if kind == "sure" or g not in linked]
                        group[kind] = joined[0]
                        if len(joined) > 1:
                            known[kind][np.isin(known[kind], joined)] = joined[0]
            if distance <= 1 - SAME:
                known["behind"][best] = max(known["behind"][best], distance)
                if weight > known["weight"][best]:
                    known["weight"][best], known["low"][best], known["high"][best] = weight, low, high
            else:
                if n == len(seen):
                    seen = np.concatenate([seen, np.zeros_like(seen)])
                seen[n] = own, group["sure"], group["possible"], behind, weight, low, high
                ids.append(doc_id)
        yield table()
    end_part()
    yield table()


def _bucket_links(members: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Run ``link_buckets`` over members (bucket, part, parts, doc_id, behind, weight), in a random order of each bucket."""
    rows = (members.join(sketches.select("doc_id", "signature"), "doc_id").repartition("bucket", "part")
            .withColumn("_order", F.xxhash64("doc_id", "bucket")).sortWithinPartitions("bucket", "part", "_order"))
    return rows.mapInArrow(lambda batches: link_buckets(batches, similarity), 
                           "bucket long, a long, b long, sure boolean, behind double, weight double")


def join_groups(ids: list[int], groups: list[int], sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs of ids that join all groups between which there are documents of at least that Jaccard similarity."""
    sizes, groups = np.array([len(s) for s in sets]), np.unique(groups, return_inverse=True)[1]
    tokens, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sets, own, links = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(len(tokens), np.int32), []
    # Whatever the largest group has in common with others is found from their side.
    for k in np.flatnonzero(groups != np.bincount(groups).argmax()):
        others = np.flatnonzero((groups != groups[k]) & (np.minimum(sizes, sizes[k]) >= similarity * np.maximum(sizes, sizes[k])))
        if len(others):
            own[sets[k]] = 1
            shared = np.add.reduceat(own[np.concatenate([sets[i] for i in others])], np.cumsum(sizes[others]) - sizes[others])
            own[sets[k]] = 0
            near = others[shared >= similarity * (sizes[others] + sizes[k] - shared)]
            joined, first = np.unique(groups[near], return_index=True)
            links += [(ids[k], ids[near[i]]) for i in first]
            groups[np.isin(groups, joined)] = groups[k]
    return links


def similar_pairs(members: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join the groups of each ``cluster`` wherever two documents' sets of shingles are similar.

    ``members`` are doc_id, group and cluster.  Large clusters are cut into
    blocks of which every two meet, but for those of the largest group.
    """
    wanted = token_filter(members.select(F.xxhash64("doc_id").alias("token")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.possible(batch["token"].to_numpy().view(np.uint64))))
            for a, b in text_blocks(batch["text"]):
                part = batch.slice(a, b - a)
                rows, tokens, _ = weighted_shingles(split_words(part["text"]))
                tokens = (tokens[np.argsort(rows, kind="stable")] >> np.uint64(32)).astype(np.uint32)
                ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(part)))])
                sets = [np.unique(tokens[i:j]).tobytes() for i, j in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in (
            "cluster", "first", "second", "doc_id", "group", "shingles"))))
        for _, met in groupby(rows, key=lambda row: row[:3]):
            ids, groups, sets = zip(*(row[3:] for row in met))
            links = join_groups(ids, groups, [np.frombuffer(s, np.uint32) for s in sets], similarity)
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    texts = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("doc_id").cast("long")).alias("token"), "text")
    sets = stored(texts.mapInArrow(read, "doc_id long, shingles binary").where("length(shingles) > 0"), "shingles")

    sizes = stored(members.groupBy("cluster", "group").count().groupBy("cluster").agg(
        F.max_by("group", "count").alias("_largest"), F.ceil(F.max("count") / BLOCK).alias("_start"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK).alias("_more")), "clusters")
    within, number = F.col("group") == F.col("_largest"), F.xxhash64("doc_id")
    block = F.when(within, F.pmod(number, "_start")).otherwise(F.col("_start") + F.pmod(number, "_more"))
    met = (members.join(sizes, "cluster").withColumn("_block", block)
           .withColumn("_other", F.explode(F.sequence(F.when(within, F.col("_start")).otherwise(0), F.expr("_start + _more - 1"))))
           .where("_block <> _other")
           .select("cluster", "group", "doc_id", F.least("_block", "_other").alias("first"), F.greatest("_block", "_other").alias("second")))
    return (met.join(sets, "doc_id").repartition("cluster", "first", "second").sortWithinPartitions("cluster", "first", "second")
            .mapInArrow(compare, "a long, b long"))


def _blocks_to_meet(rest: DataFrame) -> DataFrame:
    """Put the documents that are left of each bucket's parts into blocks of which every two meet, as parts of their own."""
    rest = rest.select("bucket", F.col("a").alias("doc_id"), "behind", "weight")
    left = rest.groupBy("bucket").agg(F.count("*").alias("_n"))
    blocks = left.select("bucket", F.when(F.col("_n") <= PART, 1).otherwise(F.ceil(2 * F.col("_n") / PART)).alias("_blocks"))
    own, other = F.pmod(F.xxhash64("doc_id", F.lit(1)), "_blocks"), F.col("_other")
    return (rest.join(blocks, "bucket").withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
            .where((other != F.col("_own")) | (F.col("_blocks") == 1))
            .select("bucket", "doc_id", "weight", F.lit(1).cast("long").alias("parts"),
                    (F.least("_own", "_other") * F.col("_blocks") + F.greatest("_own", "_other")).alias("part"), "behind"))


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id`` and the smallest id of its component, ``class_id``, for all ends of ``links`` (a, b) but the smallest.

    Large-star and small-star steps in turn: each hangs a node's neighbours on
    the smallest of them.  The number of edges never grows, and it ends when
    every component is a star.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct())
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))
        before = state


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among its near-duplicates, of every row.

    Documents are linked from a Jaccard ``similarity`` of their sets of
    five-word shingles on.  Equal texts are always in one class, also empty ones
    and those without words, which are otherwise alone, as are null texts.  Rows
    of one id share its class; a null id has a null class.  Only doc_id and text
    are read.
    """
    sketches = stored(sketch_documents(documents), "sketches")
    firsts = stored(sketches.groupBy("text_key").agg(F.min_by(F.struct("doc_id", "bands", "signature", "weight"), "doc_id").alias("s"))
                    .select("s.*", "text_key"), "texts")

    banded = firsts.select("doc_id", "weight", F.explode("bands").alias("bucket"))
    met = banded.join(banded.groupBy("bucket").agg(F.count("*").alias("_n")).where("_n > 1"), "bucket")
    parts = F.ceil(F.col("_n") / PART)
    members = met.select("bucket", "doc_id", "weight", parts.alias("parts"), F.pmod(F.xxhash64("doc_id"), parts).alias("part"),
                         F.lit(0.0).alias("behind"))
    found = stored(_bucket_links(members, firsts, similarity), "links")
    rest = _blocks_to_meet(found.where("b is null"))
    links = stored(found.where("b is not null").unionByName(_bucket_links(rest, firsts, similarity))
                   .groupBy("a", "b").agg(F.max("sure").alias("sure")), "links")

    # Groups of surely similar documents that possible links connect form a cluster, in which the shingles decide.
    sure = connected_components(links.where("sure"))
    ends = {end: sure.select(F.col("doc_id").alias(end), F.col("class_id").alias(f"_{end}")) for end in ("a", "b")}
    between = (links.where("not sure").join(ends["a"], "a", "left").join(ends["b"], "b", "left")
               .select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")))
    clusters = connected_components(between).toDF("group", "cluster")
    clusters = stored(clusters.unionByName(clusters.select(F.col("cluster").alias("group"), "cluster").distinct()), "clusters")
    members = stored(sure.toDF("doc_id", "group").join(clusters, "group").select("doc_id", "group", "cluster").unionByName(
        clusters.select(F.col("group").alias("doc_id"), "group", "cluster")), "open")
    checked = similar_pairs(members, documents, similarity)
    copies = sketches.select("doc_id", "text_key").join(
        firsts.select("text_key", F.col("doc_id").alias("_first")), "text_key").where("doc_id <> _first")
    every = sure.toDF("a", "b").unionByName(checked).unionByName(copies.select(
        F.col("doc_id").alias("a"), F.col("_first").alias("b")))
    return (documents.select("doc_id").join(connected_components(every), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
