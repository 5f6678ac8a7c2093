"""The corpus pipeline over small tables made up for the test, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

WORDS = {"en": "the river runs over old stones and the wind turns in tall green trees at night".split(), "de": "der alte fluss und ein kalter wind ziehen durch das tal wo hohe bäume stehen".split()}


def _text(lang: str, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=60)) + "."


def _tables(spark, folder: str, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for name in ("statistics", "language", "component_id"):
        docs = docs.withColumn(name, F.lit("own"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.select("doc_id", F.when(F.col("text").startswith("$$"), 0).otherwise(1).alias("quality"))
    labels.write.parquet(f"{folder}/labels.parquet")


def test_each_stage_takes_out_its_own_documents(spark, workdir):
    good = [(i, _text("en" if i % 2 else "de", i), "en" if i % 2 else "de") for i in range(1, 121)]
    junk = [(i, "$$ 0000 %% 77 " * 30, "en") for i in range(200, 240)]
    odd = [(300, good[4][1], "en"), good[7], (None, _text("en", 999), None), (301, None, None), (302, "", "en"), (303, "12 34", "en")]
    _tables(spark, workdir, good + junk + odd)
    packed = corpus_pipeline.run(spark, workdir)
    kept = [row["doc_id"] for row in packed.where("piece = 0").select("doc_id").collect()]
    assert sorted(kept, key=lambda i: (i is None, i)) == [*range(1, 121), None]


@pytest.mark.parametrize("stage", range(3))
def test_filtering_stages_keep_columns_as_they_are(spark, workdir, stage):
    _tables(spark, workdir, [(i, _text("en", i), "en") for i in range(1, 30)])
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    kept = corpus_pipeline.STAGES[stage][1](spark, docs, workdir)
    assert kept.schema == docs.schema
    assert {tuple(row)[3:] for row in kept.collect()} == {("own", "own", "own")}


def test_copies_without_an_id_leave_one_document(spark, workdir):
    texts = [_text("en", i) for i in range(4)]
    rows = [(None, texts[0], "en")] * 3 + [(None, texts[0].upper(), "en"), (None, texts[1], "en"), (7, texts[1], "en"), (None, texts[2], "en"), (8, texts[3], "en")]
    _tables(spark, workdir, rows)
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{workdir}/documents.parquet"), workdir).collect()
    assert sorted((row["text"].lower(), row["doc_id"]) for row in kept) == sorted((text.lower(), i) for text, i in zip(texts, [None, 7, None, 8], strict=True))


def test_empty_tables_give_no_sequences(spark, workdir):
    _tables(spark, workdir, [])
    assert corpus_pipeline.run(spark, workdir).count() == 0
