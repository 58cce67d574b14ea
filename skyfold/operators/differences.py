"""Differences between two copies of a table, found through a tree of digests.

Every row has a digest, and the digests of a node are those of its rows added up,
so neither order nor file layout matters.  Nodes are ranges of a hash of the key.
Comparison starts at the top and opens only nodes whose sums differ; rows are
read again and compared only in leaves that differ.  Equal tables cost one pass over each
side and a comparison of a few hundred sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.session import written

MISSING, UNEXPECTED, CHANGED, REPEATED = "missing", "unexpected", "changed", "repeated"
# Bits of the key's hash that tell a node's children apart, and rows in a leaf.
LEVEL_BITS = 8
LEAF_ROWS = 50
_HALF = 0xFFFFFFFF


def _leaf(keys: list[str], bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - bits) if bits else F.lit(0).cast("long")


def _digests(rows: DataFrame, keys: list[str], bits: int) -> DataFrame:
    """Per leaf: number of rows and the sums of both halves of their hashes."""
    row = F.xxhash64(*sorted(rows.columns))
    hashed = rows.select(_leaf(keys, bits).alias("leaf"), row.alias("row"))
    return hashed.groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("row").bitwiseAND(F.lit(_HALF))).alias("low"),
        F.sum(F.shiftrightunsigned("row", 32)).alias("high"))


def _differing(left: DataFrame, right: DataFrame, shift: int) -> DataFrame:
    """Nodes above the leaves by ``shift`` bits whose sums differ between the two digest tables."""
    signed = left.unionByName(right.select("leaf", *[(-F.col(c)).alias(c) for c in ("n", "low", "high")]))
    sums = signed.groupBy(F.shiftrightunsigned("leaf", shift).alias("node")).agg(
        *[F.sum(c).alias(c) for c in ("n", "low", "high")])
    return sums.where("n <> 0 or low <> 0 or high <> 0").select("node")


def table_differences(expected: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key that differs: ``missing``, ``unexpected``, ``changed`` or ``repeated`` in ``found``.

    ``expected`` has each key once.  A key is ``changed`` if any row of
    ``found`` differs from it in another column, with nulls equal to nulls, and
    ``repeated`` if ``found`` has it more than once, unchanged.  Both tables have the same columns.
    """
    found = found.select(*expected.columns)
    levels = max(math.ceil(math.log2(max(expected.count() / LEAF_ROWS, 1)) / LEVEL_BITS), 1)
    bits = levels * LEVEL_BITS
    sides = [written(_digests(side, keys, bits), "digests") for side in (expected, found)]
    for level in range(1, levels + 1):
        shift = bits - level * LEVEL_BITS
        open_nodes = written(_differing(*sides, shift), "open-nodes")
        if open_nodes.isEmpty():
            break
        inside = F.shiftrightunsigned("leaf", shift) == F.col("node")
        sides = [side.join(open_nodes, inside, "left_semi") for side in sides]
    leaves = open_nodes.withColumnRenamed("node", "_leaf")

    def opened(side: DataFrame) -> DataFrame:
        return side.join(leaves, _leaf(keys, bits) == F.col("_leaf"), "left_semi")

    others = sorted(set(expected.columns) - set(keys))
    left = opened(expected).select(*keys, F.struct(*others).alias("_expected"), F.lit(True).alias("_known"))
    right = opened(found).select(*keys, F.struct(*others).alias("_found"), F.lit(True).alias("_there"))
    same = F.col("_expected").eqNullSafe(F.col("_found"))
    # Copies in ``found`` meet the one expected row of their key, and are counted before anything is grouped.
    compared = left.join(right, keys, "full_outer").groupBy(*keys).agg(
        F.bool_or(F.coalesce("_known", F.lit(False))).alias("known"), F.count("_there").alias("copies"),
        F.bool_and(same).alias("same"))
    difference = (F.when(~F.col("known"), UNEXPECTED).when(F.col("copies") == 0, MISSING)
                  .when(~F.col("same"), CHANGED).when(F.col("copies") > 1, REPEATED))
    return compared.select(*keys, difference.alias("difference")).where("difference is not null")
