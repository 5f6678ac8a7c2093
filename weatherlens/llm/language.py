"""Language identification: averaged subword embeddings under a linear softmax.

A word's character n-grams hash to embeddings. A text's logits are the mean of its
n-grams' embeddings times the output weights. Both are learnt by stochastic
gradient descent on short runs of words. The product of embeddings and weights is
then taken once, so scoring a text only counts its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.llm.samples import hash_order, may_be_chosen

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 16
# Labelled documents that training reads at most, and the words it takes from each, spread evenly over the text.
TRAINING_DOCUMENTS = 3000
TRAINING_WORDS = 40
EPOCHS = 5
# Share of rightly labelled runs of any length that may fall below the score at which a text of that length is rejected.
REJECTED_SHARE = 0.001
# Numbers of n-grams from which a rejection score of its own holds, as longer texts give surer scores: a few words, a sentence, more.
LENGTHS = (0, 120, 360)
# Rightly labelled runs of a length that its own rejection score needs; the lowest of fewer would reject too many unseen texts.
CALIBRATION_RUNS = 100
UNKNOWN = "und"
# Longer texts are added up in stretches of so many characters.
STRETCH = 1 << 20
_LONGEST_WORD = 64


class Model(NamedTuple):
    """What a trained model needs to score texts."""

    languages: list[str]
    logits: np.ndarray  # by bucket: what one n-gram adds for each language
    bias: np.ndarray
    sharpness: float
    least_scores: tuple[float, ...]  # for each of LENGTHS

    def least_score(self, size: int) -> float:
        """The score below which a text of so many n-grams is rejected."""
        return self.least_scores[int(np.searchsorted(LENGTHS, size, "right")) - 1]


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Every character code as itself if it is a letter, else 0."""
    return np.array([code if chr(code).isalpha() else 0 for code in range(0x110000)], np.uint32)


def buckets(text: str) -> np.ndarray:
    """Buckets of all runs of one to three characters in a text's words.

    Words are runs of letters in lower case, and their two ends count as
    characters. A text without letters has none.
    """
    codes = _letter_codes()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")]
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]  # one mark between words
    single = codes * np.uint32(0x9E3779B1)
    double = (single[:-1] ^ (single[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[1:]
    triple = (double[:-1] ^ (double[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + codes[2:]
    if len(codes) < 3:
        return np.zeros(0, np.uint32)
    found = np.concatenate([single[codes > 0], double * np.uint32(0x27D4EB2F), triple[codes[1:-1] > 0] * np.uint32(0x165667B1)])
    return (found ^ (found >> np.uint32(16))) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(samples: list[tuple[str, str]], seed: int = 11) -> Model:
    """Fit a model to (words, language) pairs; a quarter of them sets sharpness and the rejection score.

    Every pair also gives shorter runs of its words, so that texts of a few
    words are learnt too. Without any pair the model knows no language.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in samples})
    runs, labels = [], []
    for text, language in samples:
        words = text.split()
        for size in (len(words), 12, 4):
            start = int(rng.integers(0, max(1, len(words) - size + 1)))
            found = buckets(" ".join(words[start : start + size]))
            if len(found):
                runs.append(found)
                labels.append(languages.index(language))
    if not runs:
        return Model(languages, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)), 1.0, (0.0,) * len(LENGTHS))
    target, classes = np.array(labels), len(languages)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, classes)), np.zeros(classes)
    order = rng.permutation(len(runs))
    fitted, kept_back = (order[len(runs) // 4 :], order[: len(runs) // 4]) if len(runs) >= 40 else (order, order)
    for epoch in range(EPOCHS):
        rate = 0.5 * (1 - epoch / EPOCHS)
        for batch in np.array_split(rng.permutation(fitted), max(1, len(fitted) // 32)):
            sizes = np.array([len(runs[i]) for i in batch])
            ids, column = np.unique(np.concatenate([runs[i] for i in batch]), return_inverse=True)
            cells = np.repeat(np.arange(len(batch)) * len(ids), sizes) + column
            shares = np.bincount(cells, minlength=len(batch) * len(ids)).reshape(len(batch), -1) / sizes[:, None]
            hidden = shares @ embeddings[ids]
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            back = error @ weights.T
            weights -= rate * hidden.T @ error
            bias -= rate * error.mean(axis=0)
            embeddings[ids] -= rate * shares.T @ back
    logits = embeddings @ weights
    raw, right = np.stack([logits[runs[i]].mean(axis=0) + bias for i in kept_back]), target[kept_back]
    own = np.arange(len(right))
    sharpness = min((0.25, 0.5, 1.0, 2.0, 4.0), key=lambda s: -np.log(softmax(s * raw)[own, right] + 1e-12).mean())
    scores = softmax(sharpness * raw)
    sizes, correct = np.array([len(runs[i]) for i in kept_back]), scores.argmax(axis=1) == right
    least = [0.0]
    for start, end in zip(LENGTHS, (*LENGTHS[1:], np.inf), strict=True):
        own_scores = scores.max(axis=1)[correct & (sizes >= start) & (sizes < end)]
        if start and len(own_scores) < CALIBRATION_RUNS:
            least.append(least[-1])
            continue
        found = float(np.quantile(own_scores, REJECTED_SHARE)) if len(own_scores) else 0.0
        least.append(found if start else min(0.5, found))  # among a few words, a language with the majority is never rejected
    return Model(languages, logits, bias, sharpness, tuple(least[1:]))


def identify(model: Model, text: str | None) -> tuple[str, float, bool]:
    """Language and score of a whole text, and whether the score is enough for its length; (`und`, 0, false) if it is null or has no letter."""
    counts = np.zeros(BUCKETS)
    for start in range(0, len(text or ""), STRETCH):
        counts += np.bincount(buckets(text[start : start + STRETCH]), minlength=BUCKETS)
    n = counts.sum()
    if not n or not model.languages:
        return UNKNOWN, 0.0, False
    scores = softmax(model.sharpness * (counts @ model.logits / n + model.bias))
    best = int(scores.argmax())
    return model.languages[best], float(scores[best]), bool(scores[best] >= model.least_score(n))


def training_sample(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", size: int = TRAINING_DOCUMENTS) -> list[tuple[str, str]]:
    """At most `size` labelled texts, each as some words from all over it. Ids only spread the choice, so that copies don't crowd it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = []
            for text in batch.column(2):
                words = text.as_py().split()
                size = min(len(words), TRAINING_WORDS)
                samples.append(" ".join(words[i * len(words) // size][:_LONGEST_WORD] for i in range(size)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(samples, pa.string())], ["lang", "order", "words"])

    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where("lang is not null")
    chosen = labelled.where("text is not null").select("lang", hash_order("id", "text").alias("order"), "text").where(may_be_chosen(F.col("order"), size, labelled.count()))
    rows = chosen.mapInArrow(run, "lang string, order long, words string").orderBy("order", "words", "lang").limit(size)
    return [(row["words"], row["lang"]) for row in rows.collect()]


def language_column(spark: SparkSession, model: Model, text: Column) -> Column:
    """A struct of `lang`, `score` and `accepted` for a text column.

    Texts that are null or have no letter are `und` with score 0. `accepted`
    is false for them and where the score is under the least one for the text's length.
    """
    shared = spark.sparkContext.broadcast(model)  # one megabyte, whatever the input

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [identify(shared.value, value.as_py()) for value in texts]
            langs, scores, accepted = ([row[i] for row in found] for i in range(3))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], ["lang", "score", "accepted"])

    return F.arrow_udf(run, "lang string, score double, accepted boolean")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language; two thirds of the labelled ones teach the model."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(training_sample(docs.where(~held_out())))
    found = docs.select("doc_id", held_out().alias("held_out"), language_column(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.accepted").alias("accepted"))
