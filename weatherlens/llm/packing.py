"""Best-fit packing of documents into fixed-length training sequences.

Bin packing needs only how many pieces there are of each length. Those counts,
at most one per possible length, are planned on the driver: lengths from long
to short go into the fullest sequences they fit. The plan gives every
length runs of slots, and each piece takes the slot of its rank among the pieces
of its length. Ranks come from counts per task, so no length is ever gathered
in one place.
"""

from __future__ import annotations

import os
import zlib
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlens.llm.tokens import text_encoder
from weatherlens.plans import scratch_path

SEQUENCE_TOKENS = 1024
END_ID = 2

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, task int, place long"


class Run(NamedTuple):
    """Slots for pieces of one length: from rank `first_rank` on, `each` per sequence, the first at `offset` of `sequence`."""

    first_rank: int
    each: int
    sequence: int
    offset: int


def plan_slots(counts: dict[int, int], capacity: int) -> dict[int, list[Run]]:
    """Best-fit over counts: runs of slots for every length.

    Sequences filled alike are kept as one group (free tokens, first
    sequence, how many), so the work depends on the number of lengths, not on
    the number of pieces.
    """
    groups: list[tuple[int, int, int]] = []  # sorted by free tokens
    slots: dict[int, list[Run]] = defaultdict(list)
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left, kept = 0, counts[length], []
        waiting = [*groups, (capacity, sequences, -1)]
        for free, first, number in waiting:
            while left and free >= length and number:
                each = min(free // length, left)
                taken = left // each if number < 0 else min(number, left // each)
                slots[length].append(Run(rank, each, first, capacity - free))
                insort(kept, (free - each * length, first, taken))
                rank, left, first = rank + taken * each, left - taken * each, first + taken
                if number < 0:
                    sequences += taken
                else:
                    number -= taken
            if number > 0:
                insort(kept, (free, first, number))
        groups = [group for group in kept if group[0]]
    return dict(slots)


def slot_table(spark: SparkSession, slots: dict[int, list[Run]]) -> DataFrame:
    """`length` and its `runs`, one row per length. An Arrow table needs no Python workers beside those that hold encoders."""
    runs = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
    columns = [pa.array(list(slots), pa.int64()), pa.array([[run._asdict() for run in found] for found in slots.values()], runs)]
    return spark.createDataFrame(pa.Table.from_arrays(columns, ["length", "runs"]))


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encoded pieces of at most `capacity` tokens.

    A document keeps whole unless it is longer; then its first piece takes
    what its full pieces leave. `task` and `place` number the pieces of
    each length within the task that made them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = text_encoder(tokenizer_path), Counter(), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64())
        names = ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "task", "place"]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, part = [], batch.slice(at, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encoder.encode(text) + end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        own = ids[4 * a : 4 * b]
                        rows.append((doc_id, piece, a, b - a, own, zlib.crc32(own), task, seen[b - a]))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Place every document in sequences of at most `capacity` tokens.

    One row per piece: doc_id, piece, start, length, ids (binary, unsigned
    32-bit), ids_crc32, sequence_id and offset. Every row of `docs` is packed, repeated
    ones again; a null or empty text is its end token alone. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "token-pieces")
    # Written once: a piece's rank must not change between counting and placing.
    cut_pieces(docs, tokenizer_path, capacity, id_col, text_col, end_id).write.parquet(stored)
    pieces = spark.read.parquet(stored)

    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most `capacity` rows
    slots = slot_table(spark, plan_slots(counts, capacity))

    rank = F.col("before") + F.col("place")
    run = F.element_at(F.filter("runs", lambda run: run["first_rank"] <= rank), -1)
    placed = pieces.join(ranked, ["length", "task"]).join(F.broadcast(slots), "length").withColumn("run", run).withColumn("nth", rank - F.col("run.first_rank"))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32",
        (F.col("run.sequence") + F.floor(F.col("nth") / F.col("run.each"))).alias("sequence_id"),
        (F.col("run.offset") + F.col("nth") % F.col("run.each") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes among sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path).drop("ids")
