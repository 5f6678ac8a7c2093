"""How likely whole texts are, by a log-bilinear model of words next to exact word frequencies.

Words are known by a 64-bit hash. Every word belongs to a unit: the most frequent words are
units of their own, others share one with all words that begin alike. A word's chance is
that of its unit after the words before it, times its smoothed share of the unit.

The chance of a unit is log-bilinear: weighted vectors of the preceding units add up to a
prediction, whose products with all units' vectors give normalised probabilities. The vectors are learnt by
noise-contrastive estimation: telling the unit that follows from units drawn at random. Each task
trains on its own documents, and the tasks' results are averaged after every round.

The frequencies of the most frequent words, a bounded number, are sent to all tasks. Those of all others stay in a
table, and only rare words are joined with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.plans import scratch_path

# Units that are single words, and units of words that begin alike; the end of a text and all other words have one each.
WORD_UNITS = 127
BEGINNING_UNITS = 127
ORDER = 4  # preceding words that a prediction sees
DIMENSIONS = 16
ROUNDS = 3
NOISE = 32  # units drawn at random for each block
BLOCK = 2048
RATE = 0.1
# Words whose frequencies every task holds, at most, and the places they are hashed to.
FREQUENT_WORDS = 1 << 17
_SLOT_BITS = 19
_STRETCH = 1 << 18
_GROUPS = 64
_END = 0  # the unit of the end of a text


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte: a random number, itself with A-Z in lower case, and whether it parts words."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    numbers = np.random.default_rng(42).integers(0, 1 << 64, 256, np.uint64)[lower]
    return numbers, lower, np.isin(lower, [32, *range(9, 14)])


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.full(size, value, np.uint64)) for value in (base, pow(base, -1, 1 << 64)))


def _word_hashes(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and first two bytes of every word; a new text starts at each of `breaks`."""
    numbers, lower, parts_words = _byte_tables()
    powers, inverses = _powers(max(_STRETCH, 1 << (len(data) - 1).bit_length()))
    gap = parts_words[data]
    apart = np.zeros(len(data) + 1, bool)  # whether the byte before a place is of another word
    apart[1:] = gap
    apart[breaks] = apart[0] = apart[-1] = True
    first = np.nonzero(~gap & apart[:-1])[0]
    apart[:-1] |= gap
    last = np.nonzero(~gap & apart[1:])[0]
    terms = numbers[data] * powers[: len(data)]
    sums = np.cumsum(terms)
    found = (sums[last] - sums[first] + terms[first]) * inverses[first]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    second = np.where(last > first, lower[data[np.minimum(first + 1, len(data) - 1)]], 0)
    return first, found ^ (found >> np.uint64(32)), lower[data[first]].astype(np.int32) << 8 | second


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and beginning (two bytes) of all words in the texts, and the number of words in each text.

    Words are parted by ASCII white space, and A-Z count as a-z. Texts must not be null.
    """
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at, end, starts, hashes, beginnings = bounds[0], bounds[-1], [], [], []
    while at < end:
        stop, size = end, _STRETCH
        while at + size < end:  # cut between words
            cuts = np.nonzero(_byte_tables()[2][data[at : at + size]])[0]
            text = np.searchsorted(bounds, at + size, "right") - 1
            stop = max(at + cuts[-1] + 1 if len(cuts) else at, bounds[text])
            if stop > at:
                break
            stop, size = end, 2 * size
        inside = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, stop)]
        start, found, beginning = _word_hashes(data[at:stop], inside - at)
        starts.append(start + at)
        hashes.append(found)
        beginnings.append(beginning)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    return np.concatenate(hashes), np.concatenate(beginnings), np.diff(np.searchsorted(np.concatenate(starts), bounds))


def _slices(batch: pa.RecordBatch, column: int, size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about `size` bytes of one column, and of one row at least."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def count_words(texts: DataFrame) -> DataFrame:
    """word (its hash), beginning and n, the number of times it occurs, over all of a `text` column without nulls."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, 0):
                hashes, beginnings, _ = words(part.column(0))
                found, place, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(beginnings[place]), pa.array(n)], ["word", "beginning", "n"])

    return texts.select("text").mapInArrow(run, "word long, beginning int, n long").groupBy("word", "beginning").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """What every task needs to know about the words counted; its size is bounded."""

    tokens: int  # all words and ends of texts
    distinct: int
    ends: int
    keys: np.ndarray  # by slot: the hash of the frequent word kept there
    logs: np.ndarray  # by slot: log10 of its frequency and a half
    units: np.ndarray  # by slot: its unit
    beginning_units: np.ndarray  # by the first two bytes: the unit of all other words
    unit_counts: np.ndarray  # by unit: all its words
    unit_logs: np.ndarray  # by unit: log10 of what a word's frequency is divided by; 0 for units of one word
    own: np.ndarray  # by unit: whether it is a single word or the end

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def learn_vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    """Choose frequent words and units from the counts of all words; `ends` is the number of texts."""
    level = F.floor(8 * F.log2("n"))  # a few hundred levels, whatever the counts
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    total = np.cumsum([row["words"] for row in levels], dtype=np.int64)
    held = int(np.searchsorted(total, FREQUENT_WORDS, "right"))
    frequent = counts.where(level >= levels[held - 1]["level"]).toArrow() if held else counts.limit(0).toArrow()
    order = np.lexsort((frequent["word"].to_numpy(), frequent["n"].to_numpy()))
    hashes, beginnings, n = (frequent[name].to_numpy()[order] for name in ("word", "beginning", "n"))

    known = np.zeros((2, 1 << 16), np.int64)  # by beginning: how often its words occur, and how many there are
    for beginning, *sums in counts.groupBy("beginning").agg(F.sum("n"), F.count(F.lit(1))).collect():  # 65,536 rows at most
        known[:, beginning] = sums
    own = slice(max(0, len(n) - WORD_UNITS), len(n))
    np.subtract.at(known, (slice(None), beginnings[own]), np.stack([n[own], np.ones_like(n[own])]))
    chosen = np.argsort(-known[0], kind="stable")[:BEGINNING_UNITS]
    single = own.stop - own.start + 1
    beginning_units = np.full(1 << 16, single + len(chosen), np.uint8)
    beginning_units[chosen] = single + np.arange(len(chosen))
    sums, distinct = (np.bincount(beginning_units, values, single + len(chosen) + 1) for values in known)
    sums[_END], sums[1:single] = ends, n[own]
    unit_logs = np.where(np.arange(len(sums)) < single, 0.0, np.log10(sums + 0.5 * (distinct + 1)))

    units = beginning_units[beginnings]
    units[own] = np.arange(1, single)
    keys, logs, slot_units = np.zeros(1 << _SLOT_BITS, np.uint64), np.zeros(1 << _SLOT_BITS), np.zeros(1 << _SLOT_BITS, np.uint8)
    slots = (hashes.view(np.uint64) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
    keys[slots], logs[slots], slot_units[slots] = hashes.view(np.uint64), np.log10(n + 0.5), units  # of words in one slot, the most frequent stays
    return Vocabulary(
        sum(row["n"] for row in levels) + ends, int(total[-1] if len(total) else 0) + (ends > 0), ends, keys, logs, slot_units,
        beginning_units, sums, unit_logs, np.arange(len(sums)) < single,
    )


ENCODED = "doc_id long, held_out boolean, n_words long, n_frequent long, own_logs double, shared_logs double, units binary, rare array<long>"


def encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text's units, what is known of its frequent words, and the hashes of its other words.

    `units` ends with ORDER marks: the text's end and, for the text behind it, an empty past.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)  # seven megabytes, whatever the input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in _slices(batch, 2):
                hashes, beginnings, sizes = words(part.column(2))
                slots = known.slots(hashes)
                frequent = known.keys[slots] == hashes
                units = np.where(frequent, known.units[slots], known.beginning_units[beginnings])
                logs = np.where(frequent, known.logs[slots], 0.0)
                ends = np.cumsum(sizes)

                def by_text(values: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])

                marked = np.full(len(units) + ORDER * len(sizes), _END, np.uint8)
                text = np.repeat(np.arange(len(sizes)), sizes)
                marked[np.arange(len(units)) + ORDER * text] = units
                bounds = np.concatenate([[0], ends + ORDER * np.arange(1, len(sizes) + 1)]).astype(np.int32)
                rare = np.concatenate([[0], np.cumsum(by_text(~frequent))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), part.column(1), pa.array(sizes), pa.array(by_text(frequent)), pa.array(by_text(logs * known.own[units])), pa.array(by_text(logs * ~known.own[units])),
                        pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(marked)]),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~frequent].view(np.int64))),
                    ],
                    [field.split()[0] for field in ENCODED.split(", ")],
                )

    return texts.select("doc_id", "held_out", "text").mapInArrow(run, ENCODED)


class Weights(NamedTuple):
    """Vectors of the log-bilinear model."""

    past: np.ndarray  # by unit and dimension: a preceding unit's part in the prediction
    places: np.ndarray  # by how far back it stands, and dimension: the weight of that part
    following: np.ndarray  # by unit and dimension: compared with the prediction
    bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self])

    def filled(self, flat: np.ndarray) -> Weights:
        """Weights of the same shapes with the values of `flat`."""
        ends = np.cumsum([values.size for values in self])[:-1]
        return Weights(*(new.reshape(old.shape).astype(np.float32) for new, old in zip(np.split(flat, ends), self, strict=True)))

    def predictions(self, units: np.ndarray) -> np.ndarray:
        """Prediction for every unit but the first ORDER."""
        past, n = self.past[units], len(units) - ORDER
        return sum(self.places[back] * past[ORDER - 1 - back :][:n] for back in range(ORDER))


def first_weights(unit_counts: np.ndarray, seed: int = 3) -> Weights:
    """Weights that predict every unit as often as it occurs."""
    rng, units = np.random.default_rng(seed), len(unit_counts)
    share = (unit_counts + 0.5) / (unit_counts + 0.5).sum()
    vectors = (rng.normal(0, 0.1, (units, DIMENSIONS)).astype(np.float32) for _ in range(2))
    return Weights(next(vectors), np.full((ORDER, DIMENSIONS), 1 / ORDER, np.float32), next(vectors), np.log(share).astype(np.float32))


def _summed(units: np.ndarray, values: np.ndarray, n_units: int) -> np.ndarray:
    """Sum of the rows of `values` for each unit."""
    cells = units[:, None] * DIMENSIONS + np.arange(DIMENSIONS)
    return np.bincount(cells.ravel(), values.ravel(), n_units * DIMENSIONS).reshape(n_units, -1)


def contrast(weights: Weights, units: np.ndarray, counted: np.ndarray, noise: np.ndarray, log_noise: np.ndarray) -> Weights:
    """Gradient of how well each unit is told from the `noise` units, which every place shares.

    `log_noise` is the logarithm of how many times each unit is expected among the noise; only `counted` places take part.
    """
    target, n_units = units[ORDER:], len(weights.bias)
    past, predicted, wanted = weights.past[units], weights.predictions(units), weights.following[target]
    own = np.einsum("ij,ij->i", predicted, wanted) + weights.bias[target] - log_noise[target]
    others = predicted @ weights.following[noise].T + (weights.bias - log_noise)[noise]
    pull = counted / (1 + np.exp(own))
    push = counted[:, None] / (1 + np.exp(-others))
    back = pull[:, None] * wanted - push @ weights.following[noise]
    following, bias = _summed(target, pull[:, None] * predicted, n_units), np.bincount(target, pull, n_units)
    np.subtract.at(following, noise, push.T @ predicted)
    np.subtract.at(bias, noise, push.sum(axis=0))
    spread, places = np.zeros_like(past), np.zeros_like(weights.places)
    for distance in range(ORDER):
        seen = slice(ORDER - 1 - distance, ORDER - 1 - distance + len(target))
        spread[seen] += back * weights.places[distance]
        places[distance] = np.einsum("ij,ij->j", back, past[seen])
    return Weights(_summed(units, spread, n_units), places, following, bias)


def _stream(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of many texts behind an empty past, which of them count, and where each text starts."""
    encoded = encoded.cast(pa.large_binary())
    bounds = np.frombuffer(encoded.buffers()[1], np.int64)[encoded.offset : encoded.offset + len(encoded) + 1]
    units = np.frombuffer(encoded.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    counted = np.ones(len(units), np.float32)
    for back in range(1, ORDER):
        counted[bounds[1:] - bounds[0] - back] = 0
    return np.concatenate([np.full(ORDER, _END), units]), counted, bounds[:-1] - bounds[0]


def _trained(weights: Weights, unit_counts: np.ndarray, round_number: int):
    """Per task, one row with its weights times the units it has seen, and their number."""
    share = (unit_counts + 0.5) / (unit_counts + 0.5).sum()
    log_noise = np.log(NOISE * share).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = weights, 0
        rng, squares = np.random.default_rng(round_number), np.full(len(weights.flat()), 1e-6)
        for batch in batches:
            for part in _slices(batch, 0):
                units, counted, _ = _stream(part.column(0))
                for at in range(0, len(counted), BLOCK):
                    noise = np.searchsorted(np.cumsum(share), rng.random(NOISE)).clip(max=len(share) - 1)
                    slope = contrast(own, units[at : at + BLOCK + ORDER], counted[at : at + BLOCK], noise, log_noise).flat()
                    squares += slope**2
                    own = own.filled(own.flat() + RATE * slope / np.sqrt(squares))
                seen += len(counted)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([(own.flat().astype(float) * seen).tolist()]), pa.array([seen])], ["weights", "seen"])

    return run


def _added(table: pa.Table) -> pa.Table:
    """One row with the sums of all rows' weights and counts."""
    total = sum(np.asarray(row.values) for row in table["weights"])
    return pa.table({"weights": pa.array([total.tolist()]), "seen": pa.array([sum(table["seen"].to_pylist())])})


def train_weights(encoded: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Weights:
    """Learn from all texts of `encoded` in every round; tasks start from the average of the round before."""
    weights = first_weights(vocabulary.unit_counts)
    for number in range(rounds):
        found = encoded.select("units").mapInArrow(_trained(weights, vocabulary.unit_counts, number), "weights array<double>, seen long")
        groups = found.groupBy((F.spark_partition_id() % _GROUPS).alias("group")).applyInArrow(_added, found.schema).collect()
        if groups:
            weights = weights.filled(sum(np.array(row["weights"]) for row in groups) / sum(row["seen"] for row in groups))
    return weights


def log_chances(weights: Weights, units: np.ndarray) -> np.ndarray:
    """Natural logarithm of every unit's chance after the ORDER units before it, for all but the first ORDER."""
    found = np.empty(len(units) - ORDER)
    for at in range(0, len(found), BLOCK):
        block = units[at : at + BLOCK + ORDER]
        scores = weights.predictions(block) @ weights.following.T + weights.bias
        scores -= scores.max(axis=1, keepdims=True)
        chosen = scores[np.arange(len(scores)), block[ORDER:]]
        found[at : at + BLOCK] = chosen - np.log(np.exp(scores).sum(axis=1))
    return found


def _scored(weights: Weights, unit_logs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, 1):
                units, counted, starts = _stream(part.column(1))
                found = (log_chances(weights, units) / np.log(10) - unit_logs[units[ORDER:]]) * counted
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.add.reduceat(found, starts))], ["row", "unit_score"])

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model learnt from all those that are not `held_out`.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (tokens that the learnt texts hold),
    train_tokens, base_score (by word frequencies alone) and score (the model's), both as log10 of
    the whole text's chance. Null texts count as empty: their only token is the end. Rows with a
    null or repeated id are scored like any other. If no text is learnt from, nothing is known.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    learnt = texts.where(~F.col("held_out"))
    counted = scratch_path(spark, "word-counts")
    count_words(learnt).write.parquet(counted)
    counts = spark.read.parquet(counted)
    vocabulary = learn_vocabulary(counts, learnt.count())
    stored = scratch_path(spark, "encoded-texts")
    encode_texts(texts, vocabulary).withColumn("row", F.monotonically_increasing_id()).write.parquet(stored)
    encoded = spark.read.parquet(stored)
    weights = train_weights(encoded.where(~F.col("held_out")), vocabulary)

    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    found = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"))
    scored = encoded.select("row", "units").mapInArrow(_scored(weights, vocabulary.unit_logs), "row long, unit_score double")
    joined = encoded.drop("units", "rare").join(scored, "row").join(found, "row", "left")
    n_tokens, rare_logs = F.col("n_words") + 1, F.coalesce("rare_logs", F.lit(0.0))
    size = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    return joined.select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"), (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(vocabulary.ends > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("own_logs") + F.col("shared_logs") + rare_logs + float(np.log10(vocabulary.ends + 0.5)) - n_tokens * size).alias("base_score"),
        (F.col("unit_score") + F.col("shared_logs") + rare_logs).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's score by a model of four fifths of them."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
