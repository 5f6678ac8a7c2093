"""Every text operator on empty tables and on odd rows: nulls, empty and long texts, repeats, columns named like its own."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from weatherlens.llm import bpe, language, licences, neighbours, packing, quality, simhash, sketches, token_records, url_rules
from weatherlens.plans import scratch_path

TOKENIZERS = os.environ["TOKENIZER_DIR"]
LONG = "the cat sat on the mat. " * 4000
ROWS = [
    (1, "The cat sat on the mat, and the dog lay by the door.", "en"), (1, "The cat sat on the mat, and the dog lay by the door.", "en"),
    (2, None, None), (3, "", "en"), (4, LONG, "en"), (5, " \n\t ", None), (6, "x", "en"), (None, "no id", "en"), (None, None, None), (-7, "Ünïcödé 日本 🙂 12 \x1c", "de"),
]
SCHEMA = "doc_id long, text string, lang string"


def _records(docs):
    folder = scratch_path(docs.sparkSession, "test-records")
    token_records.write_token_records(docs, folder, f"{TOKENIZERS}/word_bpe_49k.json")
    return token_records.read_token_records(docs.sparkSession, folder)


def _quality(docs):
    rules = quality.learn_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    return docs.select("doc_id", rules.score(quality.statistics_column(F.col("text"))).alias("score"))


def _language(docs):
    model = language.train(language.training_sample(docs))
    return docs.select("doc_id", language.language_column(docs.sparkSession, model, F.col("text")).alias("found"))


OPERATORS = {
    "records": _records,
    "packing": lambda docs: packing.pack_documents(docs, f"{TOKENIZERS}/byte_bpe_50k.json").where("piece = 0"),
    "codec": lambda docs: bpe.encode_texts(docs, f"{TOKENIZERS}/word_bpe_49k.json"),
    "simhash": simhash.near_duplicates,
    "sketches": sketches.compare_with_next,
    "quality": _quality,
    "language": _language,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for column in ("length", "part", "node", "component_id", "ids", "bucket", "score", "file"):
        docs = docs.withColumn(column, F.lit("own"))
    found = [row["doc_id"] for row in OPERATORS[name](docs).select("doc_id").collect()]
    assert sorted(found, key=str) == sorted((row[0] for row in ROWS), key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_licences_keep_one_row_for_each_id(spark):
    known = licences.known_licences(spark)
    assert licences.scan_licences(spark.createDataFrame([], SCHEMA), known).count() == 0
    assert licences.scan_licences(spark.createDataFrame(ROWS, SCHEMA), known).count() == len({row[0] for row in ROWS})


def test_empty_tables_of_vectors_and_urls(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
    pages, rules = spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], url_rules.RULE_SCHEMA)
    assert url_rules.judge_urls(pages, rules).count() == 0
    assert [r["verdict"] for r in url_rules.judge_urls(spark.createDataFrame([(1, "http://a.com/")], pages.schema), rules).collect()] == ["allow"]
