"""Near-duplicate texts by SimHash: fingerprints within a few bits, compared exactly in tiles.

Equal fingerprints are one class. Classes are sorted into cells by how many
bits are set in each quarter of the fingerprint. Two fingerprints that differ
in r bits have quarter counts that differ by r at most in total, so only
neighbouring cells are compared; within them every pair is, with exclusive-or
and bit counts over whole tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.operators.components import connected_components
from weatherlens.plans import scratch_path

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Classes in one tile, on average at most.
TILE = 1024

_QUARTERS = 4
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats counted; 0 without words."""
    found = (text or "").encode().lower().split()  # bytes: only A-Z is lowered, only ASCII white space parts words
    if not found:
        return 0
    shingles = list(map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))) or [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(shingles))
    cells = (hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256).ravel()
    set_bits = (np.bincount(cells, minlength=2048).reshape(8, 256) @ _BITS).ravel()
    return int.from_bytes(np.packbits(2 * set_bits > len(shingles), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _spanning(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the pairs (a, b) of positions in `nodes` join, at most one for each node."""
    label = nodes.copy()
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        if (label == before).all():
            moved = label != nodes
            return nodes[moved], label[moved]


def _tile_links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for row in range(batch.num_rows):
                a, a_nodes, b, b_nodes = (column[row].values.to_numpy() for column in batch.columns)
                i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits)
                apart = a_nodes[i] != b_nodes[j]
                if apart.any():
                    one, other = _spanning(np.concatenate([a_nodes, b_nodes]), i[apart], j[apart] + len(a))
                    left.append(one)
                    right.append(other)
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return run


def links_within(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all classes whose fingerprints differ in at most `max_bits` bits.

    `classes` holds distinct fingerprints with a `node` each. Within a pair of
    tiles the links form spanning trees instead of all pairs, which connect the same classes.
    """
    base = 17 + 2 * max_bits  # counts run from 0 to 16; the margin keeps shifted cells from wrapping round
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(0xFFFF)) for q in range(_QUARTERS)]
    cell = sum(((count + max_bits) * base**q for q, count in enumerate(counts)), F.lit(0)).cast("int")
    celled = classes.withColumn("cell", cell)
    # At most 17^4 cells, so this side is always small.
    sizes = celled.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    tiles = celled.join(F.broadcast(sizes), "cell").groupBy("cell", part.alias("part")).agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("node").alias("nodes"))

    steps = [step for step in product(range(-max_bits, max_bits + 1), repeat=_QUARTERS) if sum(map(abs, step)) <= max_bits]
    shifts = sorted(s for s in (sum(d * base**q for q, d in enumerate(step)) for step in steps) if s >= 0)
    other = tiles.select(F.col("cell").alias("at"), F.col("part").alias("other_part"), F.col("prints").alias("other_prints"), F.col("nodes").alias("other_nodes"))
    near = tiles.withColumn("at", F.explode(F.transform(F.lit(shifts), lambda shift: shift + F.col("cell"))))
    pairs = near.join(other, "at").where("at > cell or other_part >= part")
    return pairs.select("prints", "nodes", "other_prints", "other_nodes").mapInArrow(_tile_links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest id reachable over links, for every row.

    Null and empty texts share fingerprint zero, which links like any other.
    Rows with one id in common stay one document. Rows without an id are
    returned, take the component of equal fingerprints, and link nothing themselves.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "fingerprints")
    fingerprints(docs, words, id_col, text_col).write.parquet(stored)  # texts are read once
    prints = spark.read.parquet(stored)
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = connected_components(links_within(classes.where("node is not null"), max_bits))
    placed = classes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(placed, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
