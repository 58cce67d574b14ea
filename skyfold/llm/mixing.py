"""Mixing sources to target weights.

Each source gets a budget of words from its weight.  A source whose budget
exceeds its size is taken in whole epochs first; what is left is filled with a
weighted sample without replacement after Efraimidis and Spirakis: every
document draws an exponential key divided by its quality weight, and documents
are taken in order of their keys until their sizes fill the budget.

No task sorts a whole source.  Keys are cut into slices, the slices' totals are
summed first, and only the slice in which a source's budget runs out is put in
order document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.tables import stored

SIZE_PATTERN = r"[^\x20\x09-\x0D]+"
# Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
# A key in [0, 1) is cut into this many slices; the last step sorts one slice of each source.
KEY_SLICES = 4096


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   most_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of one row per source with its ``source_size``.

    The sources, by name with null last, take the weights in turn and share
    ``share`` times the total size.  A target stops at ``most_epochs`` times its
    source's size and the rest is shared again by weight.  That fixed point is
    ``min(limit, level * weight)`` for one common level: with sources ordered by
    limit / weight, each position gives the level at which it is the first not
    to be limited, and the true level is the largest of them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.lit(0.0)
    for k, w in enumerate(weights):
        weight = F.when(place % len(weights) == k, F.lit(float(w))).otherwise(weight)
    limited = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * most_epochs)
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * share
    level = (total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    return (limited.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least("_limit", F.col("_level") * F.col("_weight")))
            .drop("_weight", "_limit", "_level"))


def sampling_key(weight: Column, *identity: str | Column, seed: int = 0) -> Column:
    """Exponential key over weight, mapped to [0, 1): the smallest keys are sampled first.

    ``-log(u) / w`` is the key; ``1 - exp(-key / (1 + key))`` would do as well as
    any rising map, the plain ``key / (1 + key)`` is used.  ``u`` comes from a
    hash of the identity, so reruns draw the same sample.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11)
    uniform = (bits.cast("double") + 0.5) / float(1 << 53)
    key = -F.log(uniform) / weight
    return key / (1 + key)


def text_quality(text: Column) -> Column:
    """Weight from 0.1 to 1: the share of a text's words that start with a letter."""
    words = F.regexp_count(text, F.lit(SIZE_PATTERN))
    good = F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])\p{L}"))
    return F.greatest(F.lit(0.1), F.coalesce(good / F.nullif(words, F.lit(0)), F.lit(0.0)))


def _sized(documents: DataFrame, seed: int) -> tuple[Column, Column]:
    """Size and sampling key of a document."""
    size = F.coalesce(F.regexp_count("text", F.lit(SIZE_PATTERN)), F.lit(0)).cast("long")
    return size, sampling_key(text_quality(F.col("text")), "doc_id", F.length("text"), seed=seed)


def _cuts(sized: DataFrame, share: float) -> DataFrame:
    """Per source its size and target, its whole ``_epochs``, and the last key ``_cut`` that is taken once more."""
    slices = (sized.withColumn("_slice", F.floor(F.col("_key") * KEY_SLICES).cast("int"))
              .groupBy("source", "_slice").agg(F.sum("size").alias("_slice_size"), F.max("_key").alias("_last")))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long")
    budgets = (source_targets(slices.groupBy("source").agg(F.sum("_slice_size").alias("source_size")), share)
               .withColumn("_epochs", epochs)
               .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
               .withColumnRenamed("source", "_of"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(slices.withColumn("_before", F.coalesce(F.sum("_slice_size").over(earlier), F.lit(0)))
                    .join(budgets, F.col("source").eqNullSafe(F.col("_of")))
                    .withColumn("_whole", F.col("_before") + F.col("_slice_size") <= F.col("_rest")).drop("source"), "slices")

    # Only the slice in which a source's budget runs out is ordered document by document.
    cut = placed.where("not _whole and _before < _rest").select("_of", "_slice", "_before", "_rest")
    inside = sized.join(cut, F.col("source").eqNullSafe(F.col("_of"))
                        & (F.floor(F.col("_key") * KEY_SLICES).cast("int") == F.col("_slice")))
    order = (Window.partitionBy("_of").orderBy("_key", "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("_before") + F.sum("size").over(order) - F.col("size") / 2
    taken = inside.withColumn("_middle", middle).where("_middle <= _rest").select("_of", F.col("_key").alias("_last"))
    last = (placed.where("_whole").select("_of", "_last").unionByName(taken)
            .groupBy(F.col("_of").alias("_from")).agg(F.max("_last").alias("_cut")))
    sources = placed.select("_of", "source_size", "target", "_epochs").distinct()
    return stored(sources.join(last, F.col("_of").eqNullSafe(F.col("_from")), "left").drop("_from"), "cuts")


def _times() -> Column:
    return F.col("_epochs") + F.coalesce(F.col("_key") <= F.col("_cut"), F.lit(False)).cast("long")


def mix_sources(documents: DataFrame, share: float = 1.5, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, times.

    A document's size is its number of words; null and empty texts have size 0
    and are taken as often as their source is taken whole, or once more.
    Documents are never cut: the last one taken is the one that brings the
    source nearest to its target.  Null sources form one source.  Equal rows
    have equal keys and are taken equally often.  Only doc_id, source and text
    are read.
    """
    size, key = _sized(documents, seed)
    # Written once: the texts are read for it, and both the totals and the selection start from it.
    sized = stored(documents.select("doc_id", "source", size.alias("size"), key.alias("_key")), "sizes")
    return (sized.join(_cuts(sized, share), F.col("source").eqNullSafe(F.col("_of")))
            .select("doc_id", "source", "size", "source_size", "target", _times().alias("times")))


def take_mix(documents: DataFrame, share: float = 1.5, seed: int = 0) -> DataFrame:
    """The documents themselves, each as often as the mix takes it.

    What the mix takes follows from a document's own key and one row per
    source, so the texts stay where they are.
    """
    size, key = _sized(documents, seed)
    sized = stored(documents.select("doc_id", "source", size.alias("size"), key.alias("_key")), "sizes")
    taken = (documents.withColumn("_key", key).join(_cuts(sized, share), F.col("source").eqNullSafe(F.col("_of")))
             .withColumn("_times", _times().cast("int")).where("_times > 0"))
    return taken.withColumn("_epoch", F.explode(F.sequence(F.lit(1), "_times"))).select(*documents.columns)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix of all documents takes from each of them."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"),
                        "times", "source")
