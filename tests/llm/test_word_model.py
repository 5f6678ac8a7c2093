"""The word model against plain counts and probabilities, and on held-out documents."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from weatherlens.llm import word_model

TEXTS = ["The cat sat. The cat!", "", "  ", "the\x1cdog\tsat\n", "a", "Ünï 日本 🙂 a", None, "x" * 700_000 + " y " + "word " * 90_000, "the cat"]


def _tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]  # "" stands for the end


def test_words_and_their_beginnings():
    texts = [text or "" for text in TEXTS]
    hashes, beginnings, sizes = word_model.words(pa.array(texts).slice(1))
    plain = [word for text in texts[1:] for word in _tokens(text)[:-1]]
    assert sizes.tolist() == [len(_tokens(text)) - 1 for text in texts[1:]]
    assert len({*zip(plain, hashes.tolist(), strict=True)}) == len({*plain}) == len({*hashes.tolist()})
    assert beginnings.tolist() == [int.from_bytes(word.encode()[:2].ljust(2, b"\0")) for word in plain]


@pytest.mark.parametrize("frequent", [word_model.FREQUENT_WORDS, 3, 0])
def test_counts_and_base_score_are_exact_however_few_words_are_frequent(spark, monkeypatch, frequent):
    monkeypatch.setattr(word_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(word_model, "WORD_UNITS", 2)
    docs = spark.createDataFrame([(i if i != 4 else None, text, "own", i) for i, text in enumerate([*TEXTS, TEXTS[0]])], "doc_id long, text string, word string, n int")
    found = word_model.score_texts(docs, F.col("doc_id") % 3 == 1).collect()
    counts = Counter(word for i, text in enumerate([*TEXTS, TEXTS[0]]) if i == 4 or i % 3 != 1 for word in _tokens(text))
    total = sum(counts.values())

    def plain(i: int, text: str | None) -> tuple:
        own = _tokens(text)
        base = sum(log10((counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))) for word in own)
        return (-1 if i == 4 else i, i != 4 and i % 3 == 1, len(own), sum(counts[word] > 0 for word in own), total, round(base, 4))

    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], *r[1:5], round(r["base_score"], 4)) for r in found)
    assert got == sorted(plain(i, text) for i, text in enumerate([*TEXTS, TEXTS[0]]))
    assert all(r["score"] < 0 for r in found)


def test_chances_add_up_to_one_over_all_words_and_an_unknown_one_of_each_unit(spark):
    counts = word_model.count_words(spark.createDataFrame([(f"w{i % 40} and {'xyz'[i % 3]}{i}",) for i in range(600)], "text string"))
    known = word_model.learn_vocabulary(counts, 600)
    weights = word_model.first_weights(known.unit_counts)
    units = np.arange(len(known.unit_counts))
    past = np.array([3, 1, 2, 5])
    chances = np.exp([word_model.log_chances(weights, np.append(past, unit))[0] for unit in units])
    assert abs(chances.sum() - 1) < 1e-5
    shared = {unit: 0.5 for unit in units[~known.own]}  # an unknown word
    for row in counts.collect():
        slot = known.slots(np.array([row["word"]]).view(np.uint64))[0]
        unit = known.units[slot] if known.keys[slot] == row["word"] % (1 << 64) else known.beginning_units[row["beginning"]]
        if not known.own[unit]:
            shared[unit] += row["n"] + 0.5
    assert all(abs(log10(total) - known.unit_logs[unit]) < 1e-9 for unit, total in shared.items())


def test_gradient_equals_differences():
    rng = np.random.default_rng(5)
    weights = word_model.Weights(*(values.astype(float) for values in word_model.first_weights(rng.integers(1, 50, 9))))
    units, noise, log_noise = rng.integers(0, 9, 30), rng.integers(0, 9, 6), np.log(rng.random(9) * 6)
    counted = (rng.random(30 - word_model.ORDER) < 0.8).astype(float)

    def gain(w: word_model.Weights) -> float:
        predicted, target = w.predictions(units), units[word_model.ORDER :]
        own = (predicted * w.following[target]).sum(axis=1) + w.bias[target] - log_noise[target]
        others = predicted @ w.following[noise].T + (w.bias - log_noise)[noise]
        return -(counted * (np.log1p(np.exp(-own)) + np.log1p(np.exp(others)).sum(axis=1))).sum()

    slope = word_model.contrast(weights, units, counted, noise, log_noise)
    for part, values in enumerate(weights):
        for place in [tuple(rng.integers(0, values.shape)) for _ in range(8)]:
            moved = [gain(weights._replace(**{weights._fields[part]: values + step * (np.indices(values.shape) == np.array(place).reshape(-1, *[1] * values.ndim)).all(axis=0)})) for step in (1e-5, -1e-5)]
            assert abs((moved[0] - moved[1]) / 2e-5 - slope[part][place]) < 1e-5


def test_held_out_documents_are_likelier_than_by_frequency_alone(spark, sf001):
    found = word_model.document_scores(spark, sf001).toPandas()
    held = found[found["held_out"]]
    assert held["held_out"].sum() == sum(zlib.crc32(str(i).encode()) % 5 == 1 for i in found["doc_id"]) > 100
    assert (held["score"] > held["base_score"]).mean() > 0.85
    assert (held["score"] - held["base_score"]).sum() > 0.1 * held["n_tokens"].sum()


def test_nothing_learnt_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = word_model.score_texts(docs, F.lit(True)).orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in found] == [(1, True, 3, 0, 0, 0.0), (2, True, 1, 0, 0, 0.0)]
    assert word_model.score_texts(docs.limit(0), F.lit(False)).count() == 0
