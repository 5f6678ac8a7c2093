"""From raw documents to packed training sequences, in stages that each read what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.llm import language, packing, quality, simhash
from weatherlens.plans import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rule ensemble does not reject; its labels come from the `labels` table.

    Null and empty texts are scored like any other.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rules = quality.learn_quality(docs, labels.where(~quality.held_out()))
    scored = docs.select(F.struct("*").alias("doc"), quality.statistics_column(F.col("text")).alias("statistics"))
    return scored.where(rules.score(F.col("statistics")) >= quality.LEAST_SCORE).select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; those with a null text or no letter go."""
    model = language.train(language.training_sample(docs.where(~language.held_out())))
    found = docs.select(F.struct("*").alias("doc"), language.language_column(spark, model, F.col("text")).alias("language"))
    return found.where("language.accepted").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    Rows that repeat an id and its text become one. An id whose rows hold
    different texts goes only if all of them are copies of other documents.
    Rows without an id take one from their text, above 2^62 so that rows with an id of their own come first.
    """
    key = "_".join(["key", *docs.columns])  # longer than any column's name, so no column has it
    docs_by_key = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)))
    is_copy = F.col("doc_id") != F.col("component_id")
    found = simhash.near_duplicates(docs_by_key, id_col=key).groupBy(F.col("doc_id").alias(key)).agg(F.count(F.lit(1)).alias("rows"), F.min(is_copy).alias("copy"))
    marked = found.where("copy or rows > 1").checkpoint()
    # One kind of join at every size: the list of copies grows with the documents.
    single = docs_by_key.join(marked.select(key).hint("merge"), key, "left_anti")
    repeated = docs_by_key.join(marked.where("not copy").select(key).hint("merge"), key, "left_semi")
    return single.unionByName(repeated.dropDuplicates([key, "text"])).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, each written to the shared scratch folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        kept = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
