"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a sketch estimates how many distinct shingles a text has, how far two
texts resemble each other, and how much of one lies in the other. The sketch of a
text in parts is the merge of the parts' sketches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.llm.ranges import range_bucket
from weatherlens.llm.tokens import Memory

SHINGLE_WORDS = 5
SKETCH_HASHES = 256
# Hashes keep 40 bits: five bytes each in a stored sketch, and still far more values than a text has shingles.
HASH_BYTES = 5
_SPACE = 2.0 ** (8 * HASH_BYTES)


@lru_cache(maxsize=1)
def _word_hashes() -> Memory:
    return Memory(lambda word: xxhash.xxh64_intdigest(word))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash for every run of `words` lower-cased words; a shorter text is one run, an empty one has none."""
    found = (text or "").lower().split()
    hashes = np.fromiter(map(_word_hashes().__getitem__, found), np.uint64, len(found))
    size = min(words, len(found))
    if not size:
        return hashes
    total = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mix(total + hashes[i : i + len(total)])
    return total >> np.uint64(64 - 8 * HASH_BYTES)


def bottom_k(hashes: np.ndarray, k: int = SKETCH_HASHES) -> np.ndarray:
    """The k smallest distinct hashes, in order."""
    if len(hashes) > 8 * k:  # most of a long text's hashes need no sorting
        smallest = np.unique(np.partition(hashes, 4 * k)[: 4 * k])
        if len(smallest) >= k:
            return smallest[:k]
    return np.unique(hashes)[:k]


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_HASHES) -> np.ndarray:
    """Sketch of two texts' shingles together."""
    return np.unique(np.concatenate([a, b]))[:k]


def distinct_shingles(sketch: np.ndarray, k: int = SKETCH_HASHES) -> float:
    """Estimated number of distinct shingles; exact below k."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) * _SPACE / (float(sketch[k - 1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_HASHES) -> float:
    """Estimated share of all shingles of two texts that both have; 1 for two empty texts."""
    union = merge(a, b, k)
    if not len(union):
        return 1.0
    return np.isin(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True).sum() / len(union)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_HASHES) -> float:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first text."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, shared / distinct_shingles(a, k))


def to_text(sketch: np.ndarray) -> str:
    """A sketch as Base64 of its hashes, five little-endian bytes each."""
    return base64.b64encode(sketch.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    """The sketch of a stored fingerprint."""
    stored = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(stored, ((0, 0), (0, 8 - HASH_BYTES))).view("<u8").ravel()


def edited(text: str, following: str) -> str:
    """The text with its last half (rounded down) replaced by as many characters from the start of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, shingles double, kept_in_edited double"
)


def _with_following(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketch each text of an ordered range against its edited form and the text after it.

    Rows come in order, and behind each range stands a copy of the row that
    follows it elsewhere, marked as such, so only one text is held back.
    """

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                yield from zip(*(column.to_pylist() for column in batch.slice(start, 200).columns), strict=True)

    def done(found: list[tuple]) -> pa.RecordBatch:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        kinds = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

    held, found = None, []
    for bucket, borrowed, doc_id, text in rows():
        text = text or ""
        sketch = bottom_k(shingle_hashes(text))
        if held and held[0] == bucket and not held[1]:
            _, _, own_id, own, own_sketch = held
            changed = edited(own, text)
            changed_sketch = bottom_k(shingle_hashes(changed))
            found.append((
                own_id, len(own), hashlib.sha256(changed.encode()).hexdigest(), to_text(own_sketch), to_text(changed_sketch),
                resemblance(own_sketch, changed_sketch), resemblance(own_sketch, sketch), distinct_shingles(own_sketch), containment(own_sketch, changed_sketch),
            ))
            if len(found) == 500:
                yield done(found)
                found = []
        held = (bucket, borrowed, doc_id, text, sketch)
    if found:
        yield done(found)


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and its edited form, and compare it with that form and with the next text by ascending id.

    After the last row comes the first. Null texts count as empty; rows
    without an id come first, and rows of equal id follow each other by text.
    The table is dealt into ranges of ids of about equal size. The first row of
    each range is also sent to the range before it.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    bucket = range_bucket(F.col("doc_id"), sorted(set(cuts or [])))
    placed = rows.select(bucket.alias("bucket"), F.lit(False).alias("borrowed"), "doc_id", "text")

    # One id for each range, so at most `parts` rows.
    firsts = placed.groupBy("bucket").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")).alias("first")).orderBy("bucket").collect()
    if not firsts:
        return docs.sparkSession.createDataFrame([], SCHEMA)
    before = [firsts[-1], *firsts[:-1]]
    sent = docs.sparkSession.createDataFrame([(to["bucket"], row["first"]["doc_id"]) for to, row in zip(before, firsts, strict=True)], "bucket int, first_id long")
    borrowed = rows.join(F.broadcast(sent), F.col("doc_id").eqNullSafe(F.col("first_id"))).select("bucket", F.lit(True).alias("borrowed"), "doc_id", "text")
    ranges = placed.unionByName(borrowed).repartitionById(parts, "bucket").sortWithinPartitions("bucket", "borrowed", "doc_id", "text")
    return ranges.mapInArrow(_with_following, SCHEMA)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited copy and to the next document."""
    return compare_with_next(spark.read.parquet(f"{sf_dir}/documents.parquet"))
