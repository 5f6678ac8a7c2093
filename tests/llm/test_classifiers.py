"""Quality rules and language identification on documents kept from training."""

from __future__ import annotations

from pyspark.sql import functions as F

from weatherlens.llm.language import document_languages, held_out, identify, train, training_sample
from weatherlens.llm.quality import document_quality


def test_quality_of_held_out_documents(spark, sf001):
    found = document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert len(found) > 30 and (found["predicted"] == found["quality"]).mean() > 0.95
    assert found["score"].between(0, 1).all()


def test_language_of_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("held_out").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.98 and found["accepted"].mean() > 0.99


def test_long_texts_in_an_unlearnt_language_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train(training_sample(docs.where(~held_out()).where("lang <> 'de'")))
    accepted = {True: [], False: []}
    for row in docs.where(held_out() & (F.length("text") > 1000)).select("text", "lang").collect():
        accepted[row["lang"] == "de"].append(identify(model, row["text"])[2])
    assert len(accepted[True]) > 20 and sum(accepted[True]) < 0.1 * len(accepted[True])
    assert sum(accepted[False]) > 0.98 * len(accepted[False])
