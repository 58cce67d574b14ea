"""From raw documents to training tokens, stage by stage.

Each stage takes the documents its predecessor kept and returns documents again;
the last one writes the token files and returns where each document lies in them.
Between stages the documents are written as Parquet, so a later stage never
computes an earlier one again.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.decontaminate import find_benchmark_text
from skyfold.llm.mixing import take_mix
from skyfold.llm.near_duplicates import near_duplicates
from skyfold.llm.tables import stored
from skyfold.llm.token_files import tokenize_documents
from skyfold.llm.toxicity import fit_toxicity, score_toxicity

# Documents that are at least this likely toxic go.
TOXIC = 0.5
TOKENIZER = "word_bpe_49k.json"


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected`` (one column); rows with a null id stay."""
    ids = stored(rejected.distinct().toDF("_rejected"), "rejected")
    return docs.join(ids, docs["doc_id"] == ids["_rejected"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones among them, does not reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, score_toxicity(docs, model).where(F.col("score") >= TOXIC).select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id.

    Of equal rows one stays, too.
    """
    kept = _without(docs, near_duplicates(docs).where("doc_id <> class_id").select("doc_id"))
    ids = kept.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    repeated = stored(ids.select(F.col("doc_id").alias("_repeated")), "repeated")
    again = kept["doc_id"] == repeated["_repeated"]
    return kept.join(repeated, again, "left_anti").unionByName(
        kept.join(repeated, again, "left_semi").distinct())


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("n_hit > 0").select("doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files it writes."""
    return tokenize_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("decontamination", drop_benchmark_text),
          ("mixing", mix_to_weights), ("token_files", write_token_files)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``.

    Null and empty texts are kept as documents without words, equal rows count
    once, and rows with a null id are never rejected.  An empty table gives no rows.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return reduce(lambda docs, stage: stored(stage[1](spark, docs, sf_dir), stage[0]), STAGES, documents)
