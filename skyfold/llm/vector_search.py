"""Nearest vectors by largest inner product through an inverted multi-index.

Vectors are cut in half and each half is quantised by a codebook of its own, so
two small codebooks make a fine grid of cells.  A query visits cells in order
of the summed distance of its halves to the cells' centroids, taken from a heap
that holds only the frontier of the grid, until the visited cells hold a set
share of all vectors.  Those vectors are scored exactly.

Vectors are dealt to blocks by their cells, and so are queries by the cell they
lie in.  A query goes to the blocks it visits, and a block of vectors to those
blocks of queries that visit it, so what is moved shrinks with what is scored.

Equal vectors are one entry of the index: their scores are equal, so only the
smallest ids among them can be in a result, however many copies there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.tables import stored

CENTROIDS = 32
# Vectors the codebooks are fitted on, at most; every vector is indexed.
SAMPLE = 16_384
# Share of all entries a query scores.  Vectors without any clusters need this
# much for nine in ten of the true neighbours; clustered ones far less.
VISITED = 0.6
# Entries and queries that one task holds together, about.
ENTRY_BLOCK, QUERY_BLOCK = 16_384, 2_048
KEY = ["_k1", "_k2"]


def _usable(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Ids and finite non-zero vectors with a 128-bit key of the vector."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (rows.where(F.col(id_column).isNotNull() & finite & F.exists(v, lambda x: x != 0))
            .select(F.col(id_column).alias("_id"), v.cast("array<double>").alias("_vector"))
            .withColumns({"_k1": F.xxhash64("_vector"), "_k2": F.xxhash64(F.reverse("_vector"))}))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1)


def fit_codebook(points: np.ndarray, centroids: int = CENTROIDS, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Centroids of ``points`` by k-means; fewer points than centroids are the codebook themselves."""
    if len(points) <= centroids:
        return points.copy()
    book = points[np.random.default_rng(seed).choice(len(points), centroids, replace=False)]
    for _ in range(rounds):
        nearest = _nearest(points, book)
        for k in np.unique(nearest):
            book[k] = points[nearest == k].mean(axis=0)
    return book


def _nearest(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book ** 2).sum(axis=1) - 2 * points @ book.T, axis=1)


def _distances(queries: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distance of the queries' halves to the centroids; a larger inner product is nearer."""
    half = books[0].shape[1]
    return -queries[:, :half] @ books[0].T, -queries[:, half:] @ books[1].T


def reach(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: float) -> float:
    """Summed distance up to which a query visits cells so that they hold ``wanted`` entries.

    ``first`` and ``second`` are its distances to both codebooks and ``held``
    the entries of each cell.  The heap gives the cells in order: the next one
    after (i, j) is (i + 1, j) or (i, j + 1) in the sorted codebooks.
    """
    rows, columns = np.argsort(first), np.argsort(second)
    found, frontier, seen = 0, [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}
    distance = -np.inf
    while frontier and found < wanted:
        distance, i, j = heapq.heappop(frontier)
        found += held[rows[i], columns[j]]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(frontier, (first[rows[a]] + second[columns[b]], a, b))
    return float(distance)


def deal_cells(held: np.ndarray, size: int) -> list[range]:
    """Blocks of each cell, so that a block holds about ``size`` rows: small cells share one, large ones have several."""
    blocks, end, room = [], 0, 0
    for rows in held.tolist():
        if rows > room or not end:
            several = max(-(-rows // size), 1)
            blocks.append(range(end, end + several))
            end, room = end + several, max(size - rows, 0)
        else:
            blocks.append(range(end - 1, end))
            room -= rows
    return blocks


def _dealt(rows: DataFrame, blocks: list[range], name: str) -> DataFrame:
    """Add each row's block as ``name``; the table of cells has a fixed size."""
    table = rows.sparkSession.createDataFrame([(cell, b.start, len(b)) for cell, b in enumerate(blocks)],
                                              "_cell int, _first int, _several int")
    return (rows.join(F.broadcast(table), "_cell")
            .withColumn(name, (F.col("_first") + F.pmod("_k1", "_several")).cast("int")).drop("_first", "_several"))


def _rows_by_cell(rows: DataFrame, cells: int) -> np.ndarray:
    held = np.zeros(cells, dtype=np.int64)
    for row in rows.groupBy("_cell").count().collect():
        held[row["_cell"]] = row["count"]
    return held


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                    vector: str = "embedding", visited: float = VISITED) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each row of ``queries``: query_id, rank, vec_id, score.

    A query's own id is no result.  Equal scores rank by id, and fewer than
    ``k`` candidates give them all.  Null and zero vectors, those with null or
    non-finite components, those whose length is not the most common one, and
    rows without an id take no part on either side.
    """
    spark, usable = vectors.sparkSession, _usable(vectors, id_column, vector)
    common = usable.groupBy(F.size("_vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else 0
    usable = usable.where(F.size("_vector") == length)
    copies = Window.partitionBy(*KEY).orderBy("_id")
    entries = stored(usable.withColumn("_nth", F.row_number().over(copies)).where(F.col("_nth") <= k + 1)
                     .groupBy(*KEY).agg(F.first("_vector").alias("_vector"), F.sort_array(F.collect_list("_id")).alias("_ids")),
                     "vectors")
    asked = _usable(queries, id_column, vector).where(F.size("_vector") == length)
    size = entries.count()
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    sample = _matrix(entries.orderBy(F.xxhash64(*KEY), *KEY).limit(SAMPLE).select("_vector").toArrow()["_vector"])
    half = length // 2
    books = fit_codebook(sample[:, :half]), fit_codebook(sample[:, half:])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = _matrix(batch["_vector"])
                cells = _nearest(points[:, :half], books[0]) * len(books[1]) + _nearest(points[:, half:], books[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32))],
                                                 [*batch.schema.names, "_cell"])

    indexed = stored(entries.mapInArrow(assign, "_k1 long, _k2 long, _vector array<double>, _ids array<long>, _cell int"),
                     "cells")
    held = _rows_by_cell(indexed, len(books[0]) * len(books[1]))
    entry_blocks, wanted = deal_cells(held, ENTRY_BLOCK), max(visited * size, k + 1)
    grid = held.reshape(len(books[0]), -1)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                first, second = _distances(_matrix(batch["_vector"]), books)
                limits = [reach(a, b, grid, wanted) for a, b in zip(first, second)]
                visits = [sorted({block for cell in np.flatnonzero(((a[:, None] + b <= limit) & (grid > 0)).ravel())
                                  for block in entry_blocks[cell]}) for a, b, limit in zip(first, second, limits)]
                cells = first.argmin(axis=1) * len(books[1]) + second.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(limits), pa.array(cells.astype(np.int32)), pa.array(visits, pa.list_(pa.int32()))],
                    [*batch.schema.names, "_reach", "_cell", "_visits"])

    distinct = stored(asked.groupBy(*KEY).agg(F.first("_vector").alias("_vector"))
                      .mapInArrow(plan, "_k1 long, _k2 long, _vector array<double>, _reach double, _cell int, _visits array<int>"),
                      "queries")
    query_blocks = deal_cells(_rows_by_cell(distinct, len(held)), QUERY_BLOCK)

    def search(entry: pa.Table, query: pa.Table) -> pa.Table:
        found: dict[str, list] = {"_k1": [], "_k2": [], "_score": [], "_ids": []}
        if len(entry) and len(query):
            entry = entry.sort_by("_cell")
            points, cells, ids = _matrix(entry["_vector"]), entry["_cell"].to_numpy(), entry["_ids"].to_pylist()
            lowest, edges = np.array([i[0] for i in ids]), np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
            for start in range(0, len(query), 256):
                part = query.slice(start, 256)
                wanted_vectors, limits = _matrix(part["_vector"]), part["_reach"].to_numpy()
                first, second = _distances(wanted_vectors, books)
                scores = np.full((len(part), len(points)), -np.inf)
                for a, b in zip(edges[:-1], edges[1:]):
                    i, j = divmod(int(cells[a]), len(books[1]))
                    visits = np.flatnonzero(first[:, i] + second[:, j] <= limits)
                    scores[visits, a:b] = np.einsum("qd,nd->qn", wanted_vectors[visits], points[a:b])
                keys = list(zip(part["_k1"].to_pylist(), part["_k2"].to_pylist()))
                for row, (k1, k2) in zip(scores, keys):
                    least = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else -np.inf
                    near = np.flatnonzero((row >= least) & (row > -np.inf))
                    near = near[np.lexsort((lowest[near], -row[near]))][:k + 1]
                    found["_k1"] += [k1] * len(near)
                    found["_k2"] += [k2] * len(near)
                    found["_score"] += row[near].tolist()
                    found["_ids"] += [ids[n] for n in near]
        return pa.table(found, schema=pa.schema([("_k1", pa.int64()), ("_k2", pa.int64()), ("_score", pa.float64()),
                                                 ("_ids", pa.list_(pa.int64()))]))

    pairs = ["_entries", "_queries"]
    right = _dealt(distinct, query_blocks, "_queries").withColumn("_entries", F.explode("_visits")).drop("_visits")
    meeting = stored(right.select(*pairs).distinct(), "meetings")
    left = _dealt(indexed, entry_blocks, "_entries").join(meeting, "_entries")
    hits = left.groupBy(*pairs).cogroup(right.groupBy(*pairs)).applyInArrow(
        search, "_k1 long, _k2 long, _score double, _ids array<long>")

    best = Window.partitionBy(*KEY).orderBy(F.desc("_score"), "_hit")
    ranked = (hits.select(*KEY, "_score", F.explode("_ids").alias("_hit"))
              .withColumn("_nth", F.row_number().over(best)).where(F.col("_nth") <= k + 1)
              .groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("_nth", "_hit", "_score"))).alias("_hits")))
    others = F.slice(F.filter("_hits", lambda h: h["_hit"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("_id").alias("query_id"), *KEY).join(ranked, KEY)
            .select("query_id", F.posexplode(others).alias("_at", "_found"))
            .select("query_id", (F.col("_at") + 1).alias("rank"), F.col("_found._hit").alias("vec_id"),
                    F.col("_found._score").alias("score")))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))
