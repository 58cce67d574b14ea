"""Exact order statistics without gathering a group in one task.

An exact percentile aggregate keeps every distinct value of a group in one
buffer.  Here each target rank is first bracketed with ``percentile_approx``,
whose rank error is at most n / accuracy; then one pass counts the values
below the bracket, and only the distinct values inside it (a few per ten
thousand of the group) are sorted to find the exact value.  A bracket that
misses its rank (it cannot, given the sketch's bound) is widened to the whole
group, so the answer is exact in every case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.session import written

DEFAULT_ACCURACY = 10_000


def select_ranks(values: DataFrame, keys: list[str], value: str,
                 targets: dict[str, tuple[float, Column]],
                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Values at given ranks, per group.

    ``targets`` maps an output name to ``(p, rank)``: ``p`` is the fraction near
    which the rank lies and ``rank`` a 1-based rank expression over ``n``.
    Returns one row per group with ``n`` and one column per target.
    """
    margin = 3.0 / accuracy
    names = list(targets)
    lows = [max(targets[t][0] - margin, 0.0) for t in names]
    highs = [min(targets[t][0] + margin, 1.0) for t in names]
    ps = sorted(set(lows + highs))
    summary = written(values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, ps, accuracy).alias("_q"),
    ), "percentiles")
    n = F.col("n")
    brackets = []
    for t, lo, hi in zip(names, lows, highs):
        rank = targets[t][1]
        lo_val = F.lit(float("-inf")) if lo <= 0.0 else F.col("_q")[ps.index(lo)]
        hi_val = F.lit(float("inf")) if hi >= 1.0 else F.col("_q")[ps.index(hi)]
        brackets.append(summary.select(*keys, "n", F.lit(t).alias("_target"),
                                       rank.alias("_rank"), lo_val.alias("_lo"), hi_val.alias("_hi")))
    bracket = brackets[0]
    for b in brackets[1:]:
        bracket = bracket.unionByName(b)
    v = F.col(value)
    # One pass counts values below and inside each bracket.
    located = (values.join(bracket, on=keys, how="inner")
               .groupBy(*keys, "_target")
               .agg(F.sum(F.when(v < F.col("_lo"), 1).otherwise(0)).alias("_below"),
                    F.sum(F.when((v >= F.col("_lo")) & (v <= F.col("_hi")), 1).otherwise(0)).alias("_inside")))
    checked = bracket.join(located, on=[*keys, "_target"], how="inner")
    hit = (F.col("_rank") > F.col("_below")) & (F.col("_rank") <= F.col("_below") + F.col("_inside"))
    final = written(checked.select(
        *keys, "n", "_target", "_rank",
        F.when(hit, F.col("_lo")).otherwise(F.lit(float("-inf"))).alias("_lo"),
        F.when(hit, F.col("_hi")).otherwise(F.lit(float("inf"))).alias("_hi"),
        F.when(hit, F.col("_below")).otherwise(F.lit(0)).alias("_below")), "brackets")
    # Distinct values inside the bracket with their multiplicities.
    inside = (values.join(final, on=keys, how="inner")
              .where((v >= F.col("_lo")) & (v <= F.col("_hi")))
              .groupBy(*keys, "_target", "_rank", "_below", v.alias("_v"))
              .agg(F.count(F.lit(1)).alias("_m")))
    w = Window.partitionBy(*keys, "_target").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_upto", F.col("_below") + F.sum("_m").over(w))
    picked = (ranked.where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_m") < F.col("_rank")))
              .select(*keys, "_target", "_v"))
    wide = picked.groupBy(*keys).pivot("_target", names).agg(F.first("_v"))
    return summary.select(*keys, "n").join(wide, on=keys, how="left")
