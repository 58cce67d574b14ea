"""Sharding by a k-d tree: shards of about equal size whose documents are alike.

Each document is a point whose coordinates are metadata, such as its language and
how long it is.  A cell of points is cut at the weighted median
along its widest coordinate until it holds the target number of bytes.  Medians
are found without sorting: all cells of a level are counted into histograms at
once, and only the bar that holds a median is counted again, more finely.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.tables import stored
from skyfold.session import new_work_dir

SHARDS = 16
# Copies of a text mostly share their language, but not where they were found.
DIMENSIONS = ("lang",)
# Bars counted at once for all cells of a level; this many rows can reach the driver.
BARS = 1 << 14
# How far a cut may lie from the exact median, as a share of a shard: anywhere, and to keep copies of a text together.
SLACK, COPIES_SLACK = 0.001, 0.01
# Documents of a shard are numbered in groups of about this many.
GROUP_ROWS = 2000

# Every coordinate and tie-breaker lies from 0 to this.
_LARGEST = (1 << 62) - 1


def _hashed(*columns: Column) -> Column:
    return F.xxhash64(*columns).bitwiseAND(F.lit(_LARGEST))


def text_bytes(text: Column) -> Column:
    """Bytes of a text in UTF-8 and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class Cut:
    """The last point of a cell, by its coordinate ``axis``, that does not move to cell ``right``."""

    cell: int
    right: int
    axis: int
    value: int
    last_text: int
    last_id: int


@dataclass(frozen=True)
class _Search:
    """Where the median of a cell is looked for: in one column of the place, between two values."""

    cell: int
    axis: int
    column: int
    value: int
    same_text: int
    low: int
    high: int
    below: int   # weight known to lie before ``low``
    wanted: int  # weight that belongs before the cut


def _points(docs: DataFrame, dimensions: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    """``docs`` with the coordinates, tie-breakers and size of every document."""
    size = text_bytes(F.col("text"))
    axes = [*[_hashed(F.col(d)) for d in dimensions], (F.log2(size.cast("double")) * (1 << 40)).cast("long")]
    names = [f"_axis{n}" for n in range(len(axes))]
    return docs.withColumns({**dict(zip(names, axes)), "_text": _hashed(F.col("text")), "_id": _hashed(F.col("doc_id")),
                             "_size": size}), names


def _with_cell(points: DataFrame, rows: list) -> DataFrame:
    """Join each point to the row of its cell; there are fewer rows than shards, so they are broadcast."""
    names = [f.name for f in fields(rows[0])]
    values = ", ".join(f"({', '.join(str(getattr(row, name)) + 'L' for name in names)})" for row in rows)
    table = points.sparkSession.sql(f"SELECT * FROM VALUES {values} AS cells({', '.join('_' + n for n in names)})")
    return points.join(F.broadcast(table), F.col("shard") == F.col("_cell"), "left")


def _coordinate(axes: list[str]) -> Column:
    return F.array(*axes)[F.col("_axis").cast("int")]


def place(points: DataFrame, axes: list[str], levels: list[list[Cut]]) -> DataFrame:
    """Add ``shard``: the cell of every point after the cuts of all levels."""
    out = points.withColumn("shard", F.lit(0))
    for cuts in levels:
        out = (_with_cell(out, cuts).withColumn("_at", _coordinate(axes))
               .withColumn("shard", F.expr(
                   "if(_at > _value or _at = _value and (_text > _last_text or _text = _last_text and _id > _last_id),"
                   " int(_right), shard)"))
               .select(*points.columns, "shard"))
    return out


def _histograms(placed: DataFrame, axes: list[str], searches: list[_Search]) -> dict[int, list]:
    """Per cell, its bars in order: weight and the range of each column of the place."""
    bars = max(BARS // len(searches), 8)
    at = _with_cell(placed, searches).where("_cell is not null").withColumn("_at", _coordinate(axes))
    at = at.withColumn("_key", F.array("_at", "_text", "_id")[F.col("_column").cast("int")])
    inside = at.where("(_column < 1 or _at = _value) and (_column < 2 or _text = _same_text)"
                      " and _key between _low and _high")
    bar = F.expr(f"int(double(_key - _low) / double(_high - _low + 1) * {bars})")
    ranges = [f(c).alias(f"{c}_{f.__name__}") for c in ("_at", "_text", "_id") for f in (F.min, F.max)]
    rows = inside.groupBy("shard", bar.alias("bar")).agg(F.sum("_size").alias("size"), *ranges).collect()
    found: dict[int, list] = {s.cell: [] for s in searches}
    for row in sorted(rows, key=lambda r: r["bar"]):
        found[row["shard"]].append((row["size"], [(row[f"{c}_min"], row[f"{c}_max"]) for c in ("_at", "_text", "_id")]))
    return found


def _narrow(search: _Search, bars: list, shard_bytes: float) -> _Search | tuple[int, int, int]:
    """The bar to look into next, or the last place before the cut."""
    below = search.below
    for size, ranges in bars:
        if below + size >= search.wanted:
            break
        below += size
    low, high = ranges[search.column]
    known = (search.value, search.same_text)[:search.column]
    column = search.column + (low == high)
    before, after = search.wanted - below, below + size - search.wanted
    slack = math.inf if column > 2 else (COPIES_SLACK if column == 2 else SLACK) * shard_bytes
    if min(before, after) <= slack:
        end = (*known, low - 1) if before < after else (*known, high)
        return (*end, *[_LARGEST] * (3 - len(end)))
    if low == high:
        fixed = (*known, low, 0)[:2]
        return replace(search, column=column, value=fixed[0], same_text=fixed[1], low=ranges[column][0],
                       high=ranges[column][1], below=below)
    return replace(search, low=low, high=high, below=below)


def fit_tree(points: DataFrame, axes: list[str], shards: int) -> list[list[Cut]]:
    """The cuts, level by level, that deal ``points`` to ``shards`` cells of about equal weight."""
    bounds = [f(a).alias(f"{a}_{f.__name__}") for a in axes for f in (F.min, F.max)]
    leaves, levels, whole, shard_bytes = {0: shards}, [], None, 0.0
    while any(n > 1 for n in leaves.values()):
        placed = place(points, axes, levels)
        cells = {r["shard"]: r for r in placed.groupBy("shard").agg(F.sum("_size").alias("size"), *bounds).collect()}
        if whole is None and cells:
            whole = [max(cells[0][f"{a}_max"] - cells[0][f"{a}_min"], 1) for a in axes]
            shard_bytes = cells[0]["size"] / shards
        searches, cuts = [], []
        for cell, n in leaves.items():
            if n > 1 and cell in cells:
                row = cells[cell]
                widths = [(row[f"{a}_max"] - row[f"{a}_min"]) / w for a, w in zip(axes, whole)]
                axis = widths.index(max(widths))
                searches.append(_Search(cell, axis, 0, 0, 0, row[f"{axes[axis]}_min"], row[f"{axes[axis]}_max"], 0,
                                        row["size"] * (n // 2) // n))
        while searches:
            bars = _histograms(placed, axes, searches)
            results = [(s, _narrow(s, bars[s.cell], shard_bytes)) for s in searches]
            cuts += [Cut(s.cell, s.cell + leaves[s.cell] // 2, s.axis, *r) for s, r in results if isinstance(r, tuple)]
            searches = [r for _, r in results if isinstance(r, _Search)]
        halves = {c.cell: leaves[c.cell] // 2 for c in cuts}
        # A cell without points needs no cuts.
        leaves = {**{c: halves.get(c, 1) for c in leaves}, **{c + h: leaves[c] - h for c, h in halves.items()}}
        if cuts:
            levels.append(cuts)
    return levels


def write_shards(docs: DataFrame, folder: str, target_bytes: int | None = None, shards: int = SHARDS,
                 dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Write ``docs`` to one folder per shard and return what was written.

    Adds ``shard``, from 0, and ``slot``, the place in the shard, from 0 without
    gaps.  There are as many shards as ``target_bytes`` asks for, else
    ``shards``.  ``dimensions`` are the columns that documents of a shard should
    share, besides their length.  Columns of ``docs`` named ``shard`` or
    ``slot`` are replaced.

    A text counts its UTF-8 bytes and one more, so null and empty texts count
    one.  Copies of a text that agree in ``dimensions`` stay together unless a
    cut through them is needed for equal sizes; rows equal in id and text always do.  Null ids and null
    metadata are values like any other.  An empty table gives an empty result.
    """
    kept = docs.drop("shard", "slot")
    points, axes = _points(kept, dimensions)
    narrow = stored(points.select(*axes, "_text", "_id", "_size"), "points")
    rows, total = narrow.agg(F.count(F.lit(1)), F.coalesce(F.sum("_size"), F.lit(0))).first()
    if target_bytes:
        shards = max(math.ceil(total / target_bytes), 1)
    levels = fit_tree(narrow, axes, shards)

    # Slots: shards are numbered group by group, each after all documents of the groups before it.
    group = F.pmod(F.xxhash64("_id", "_text"), F.lit(math.ceil(max(rows, 1) / shards / GROUP_ROWS))).cast("int")
    counts = place(narrow, axes, levels).groupBy("shard", group.alias("_group")).count()
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(counts.select(F.col("shard").alias("_shard"), F.col("_group").alias("_of"),
                                 F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base")), "slot-bases")
    within = Window.partitionBy("shard", "_group").orderBy("_id", "_text")
    numbered = (place(points, axes, levels).withColumn("_group", group)
                .join(bases, (F.col("shard") == F.col("_shard")) & (F.col("_group") == F.col("_of")))
                .withColumn("slot", F.col("_base") + F.row_number().over(within) - 1)
                .select(*kept.columns, "slot", "shard"))
    numbered.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(numbered.schema).parquet(folder)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of about equal size, with a checksum of each text as it was written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    written = write_shards(docs, f"{new_work_dir(spark, 'shards')}/documents")
    return written.select(
        "doc_id", text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source", "lang")
