"""Ordered scans that stay parallel when one group holds most of the rows.

A window ``partitionBy(metric).orderBy(arrival)`` runs each group in a single
task: with a handful of metrics, or one station sending a large share of all
records, that is one task for most of the data.  The operators here split every
group into *blocks*, contiguous slices of arrival time (one minute by
default), and work in three steps:

1. total each (group, block): a grouped aggregate with map-side partials;
2. take exclusive prefixes over the small table of block totals, in two levels
   (blocks within a day, then days), so no task sees more than one group-day of
   block rows or one group's day totals;
3. join the prefixes back and finish with a window inside each block.

A block holds at most one group's rows of one time slice, so its size is bounded
by the ingest rate, not by the table or the group.  Results equal the plain
window's, up to the order in which doubles are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.timeutil import floor_time
from skyfold.session import materialize

BLOCK_UNIT = "minute"
SPAN_UNIT = "day"
_BLOCK = "_block"
_SPAN = "_span"


def _block_col(time_col: str, unit: str) -> Column:
    return floor_time(F.col(time_col), unit)


def exclusive_prefix(table: DataFrame, keys: list[str], time_col: str, cols: list[str],
                     span_unit: str | None = SPAN_UNIT) -> DataFrame:
    """Add ``<c>_before`` for each column: its total over earlier rows of the group.

    ``table`` has one row per (keys, time_col).  With ``span_unit`` the prefix
    is taken over spans (days) first and then within each span, so no window
    sees more than one group-span of rows; without it, one window per group
    runs over the whole table, which suits tables of one row per group-minute.
    """
    if span_unit is None:
        w = Window.partitionBy(*keys).orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
        return table.select("*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_before") for c in cols])
    with_span = table.withColumn(_SPAN, floor_time(F.col(time_col), span_unit))
    w_in = Window.partitionBy(*keys, _SPAN).orderBy(time_col)
    in_span = with_span.select(
        "*", *[F.coalesce(F.sum(c).over(w_in.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
               .alias(f"_{c}_in") for c in cols],
        *[F.sum(c).over(Window.partitionBy(*keys, _SPAN)).alias(f"_{c}_total") for c in cols])
    span_totals = in_span.groupBy(*keys, _SPAN).agg(*[F.first(f"_{c}_total").alias(f"_{c}_total") for c in cols])
    w_span = Window.partitionBy(*keys).orderBy(_SPAN).rowsBetween(Window.unboundedPreceding, -1)
    span_prefix = span_totals.select(
        *keys, _SPAN, *[F.coalesce(F.sum(f"_{c}_total").over(w_span), F.lit(0)).alias(f"_{c}_span") for c in cols])
    joined = in_span.join(span_prefix, on=[*keys, _SPAN], how="inner")
    return joined.select(
        *table.columns,
        *[(F.col(f"_{c}_span") + F.col(f"_{c}_in")).alias(f"{c}_before") for c in cols])


def running_totals(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column],
                   time_col: str = "appended_at", unit: str = BLOCK_UNIT, latest: dict[str, str] | None = None,
                   only: Column | None = None) -> DataFrame:
    """Add inclusive running totals of each expression, in ``order`` within ``keys``.

    ``order`` must start with ``time_col`` (blocks are slices of it) and should
    be unique within a group.  Keys must be non-null.  One window over
    (group, block) gives the running totals inside each block; those of its last
    row are the block's totals.  They, one row per group-minute, get their
    exclusive prefix and are joined back.

    ``latest`` names columns to add with the last non-null value so far of
    others.  With ``only``, just the rows where it holds are returned: ``df`` is
    then read and ordered once, and of its other rows only block ends go on.
    """
    names, latest = list(sums), latest or {}
    blocked = df.withColumn(_BLOCK, _block_col(time_col, unit))
    w = Window.partitionBy(*keys, _BLOCK).orderBy(*[F.col(c) for c in order])
    w_row = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = blocked.select(
        "*", *[F.sum(expr).over(w_row).alias(f"_{n}_in") for n, expr in sums.items()],
        *[F.last(c, ignorenulls=True).over(w_row).alias(f"_{n}_in") for n, c in latest.items()],
        F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    if only is not None:
        inner = materialize(inner.where(only | F.col("_last")))
    ends = inner.where("_last").select(*keys, _BLOCK, *[F.col(f"_{n}_in").alias(n) for n in [*names, *latest]])
    w_earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = exclusive_prefix(ends, keys, _BLOCK, names, span_unit=None).select(
        *keys, _BLOCK, *[f"{n}_before" for n in names],
        *[F.last(n, ignorenulls=True).over(w_earlier).alias(f"{n}_before") for n in latest])
    joined = (inner if only is None else inner.where(only)).join(prefix, on=[*keys, _BLOCK], how="inner")
    for n in names:
        joined = joined.withColumn(n, F.col(f"{n}_before") + F.col(f"_{n}_in"))
    for n in latest:
        joined = joined.withColumn(n, F.coalesce(f"_{n}_in", f"{n}_before"))
    return joined.drop(_BLOCK, "_last", *[f"_{n}_in" for n in [*names, *latest]],
                       *[f"{n}_before" for n in [*names, *latest]])


def with_position(df: DataFrame, keys: list[str], order: list[str], name: str = "position",
                  time_col: str = "appended_at", unit: str = BLOCK_UNIT) -> DataFrame:
    """Add the 1-based position of each row in ``order`` within ``keys``."""
    return running_totals(df, keys, order, {name: F.lit(1).cast("long")}, time_col, unit)


def with_previous(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                  time_col: str = "appended_at", unit: str = BLOCK_UNIT,
                  prefix: str = "prev_", block: Column | None = None) -> DataFrame:
    """Add ``prev_<c>``: the values of the previous row in ``order`` within ``keys``.

    Inside a block this is ``lag``; the first row of a block takes the last row
    of the group's nearest earlier block, found on the table of block ends.
    ``block`` overrides the time slices with any expression that rises with
    ``order`` (for example an offset range).
    """
    blocked = df.withColumn(_BLOCK, block if block is not None else _block_col(time_col, unit))
    w = Window.partitionBy(*keys, _BLOCK).orderBy(*[F.col(c) for c in order])
    inner = blocked.select("*", *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in cols],
                           (F.row_number().over(w) == 1).alias("_first"),
                           F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    ends = inner.where(F.col("_last")).select(*keys, _BLOCK, F.struct(*[F.col(c) for c in cols]).alias("_end"))
    carried = ends.select(*keys, _BLOCK, F.lag("_end").over(Window.partitionBy(*keys).orderBy(_BLOCK)).alias("_carry"))
    joined = inner.join(carried, on=[*keys, _BLOCK], how="inner")
    for c in cols:
        joined = joined.withColumn(f"{prefix}{c}", F.when(F.col("_first"), F.col("_carry")[c])
                                   .otherwise(F.col(f"{prefix}{c}")))
    return joined.drop(_BLOCK, "_carry", "_first", "_last")


def with_following_min(df: DataFrame, keys: list[str], order: list[str], col: str, name: str,
                       time_col: str = "appended_at", unit: str = BLOCK_UNIT) -> DataFrame:
    """Add the smallest ``col`` of the row itself and all rows after it in ``order`` within ``keys``."""
    blocked = df.withColumn(_BLOCK, _block_col(time_col, unit))
    w = (Window.partitionBy(*keys, _BLOCK).orderBy(*[F.col(c).desc() for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_blocks = Window.partitionBy(*keys).orderBy(F.col(_BLOCK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = (blocked.groupBy(*keys, _BLOCK).agg(F.min(col).alias("_min"))
             .select(*keys, _BLOCK, F.min("_min").over(w_blocks).alias("_later")))
    return (blocked.withColumn("_in", F.min(col).over(w)).join(later, on=[*keys, _BLOCK], how="inner")
            .withColumn(name, F.least("_in", "_later")).drop(_BLOCK, "_in", "_later"))


def with_chunks(df: DataFrame, keys: list[str], position: str, chunk_rows: int, halo: int) -> DataFrame:
    """Cut each group into chunks of ``chunk_rows`` consecutive positions.

    Adds ``_chunk`` and ``_native``.  The last ``halo`` rows of each chunk are
    copied into the next chunk with ``_native`` false, so a computation that
    looks back at most ``halo`` rows can run chunk by chunk.
    """
    if halo >= chunk_rows:
        raise ValueError("halo must be smaller than the chunk")
    chunk = F.floor((F.col(position) - 1) / F.lit(chunk_rows)).cast("long")
    base = df.withColumn("_chunk", chunk).withColumn("_native", F.lit(True))
    tail = (df.where((F.col(position) - 1) % F.lit(chunk_rows) >= F.lit(chunk_rows - halo))
            .withColumn("_chunk", chunk + 1).withColumn("_native", F.lit(False)))
    return base.unionByName(tail)


def mark_runs(df: DataFrame, keys: list[str], order: list[str], col: str, breaks,
              name: str = "run_id", time_col: str = "appended_at", unit: str | None = BLOCK_UNIT) -> DataFrame:
    """Number the runs of each group in one blocked pass.

    A row starts a new run when it is the group's first row or when
    ``breaks(previous, current)`` holds for the values of ``col`` in the row
    before it and in it.  Inside each block one window gives the previous
    value and the starts so far; the block table (first value, last value,
    starts inside) then yields, per block, whether its first row starts a run
    and how many runs began in earlier blocks.  Rows get ``name``, the 1-based
    number of their run, and ``prev_<col>``.  Without ``unit``, one window per
    group runs over the whole table, which suits tables of one row per group and
    slice of time.
    """
    if unit is None:
        w_group = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
        previous = df.withColumn(f"prev_{col}", F.lag(col).over(w_group))
        starts = F.col(f"prev_{col}").isNull() | breaks(F.col(f"prev_{col}"), F.col(col))
        return previous.withColumn(name, F.sum(starts.cast("long")).over(
            w_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    blocked = df.withColumn(_BLOCK, _block_col(time_col, unit))
    w = Window.partitionBy(*keys, _BLOCK).orderBy(*[F.col(c) for c in order])
    inner = blocked.select("*", F.lag(col).over(w).alias("_prev_in"), F.row_number().over(w).alias("_rn"))
    inner_start = ((F.col("_rn") > 1) & breaks(F.col("_prev_in"), F.col(col))).cast("long")
    inner = inner.withColumn("_starts_in", F.sum(inner_start).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    order_key = F.struct(*[F.col(c) for c in order])
    blocks = inner.groupBy(*keys, _BLOCK).agg(
        F.min_by(col, order_key).alias("_first"), F.max_by(col, order_key).alias("_last"),
        F.max("_starts_in").alias("_n_in"))
    w_blocks = Window.partitionBy(*keys).orderBy(_BLOCK)
    blocks = blocks.withColumn("_prev_last", F.lag("_last").over(w_blocks))
    first_starts = (F.col("_prev_last").isNull() | breaks(F.col("_prev_last"), F.col("_first"))).cast("long")
    blocks = blocks.withColumn("_first_starts", first_starts)
    blocks = blocks.withColumn("_before", F.coalesce(
        F.sum(F.col("_first_starts") + F.col("_n_in")).over(w_blocks.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    joined = inner.join(blocks.select(*keys, _BLOCK, "_prev_last", "_first_starts", "_before"),
                        on=[*keys, _BLOCK], how="inner")
    return (joined
            .withColumn(name, F.col("_before") + F.col("_first_starts") + F.col("_starts_in"))
            .withColumn(f"prev_{col}", F.when(F.col("_rn") == 1, F.col("_prev_last")).otherwise(F.col("_prev_in")))
            .drop(_BLOCK, "_prev_in", "_rn", "_starts_in", "_prev_last", "_first_starts", "_before"))
