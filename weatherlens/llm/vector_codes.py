"""Short codes for vectors: every part of a vector is replaced by the number of the nearest entry in a codebook.

Codebooks are learnt in rounds: parts go to their nearest entries, and entries
move to the mean of their parts. The search follows LAESA (linear approximating and
eliminating search). Each part's distances to a few fixed pivots are computed once and kept with the vector.
A round only measures entries against pivots: how far two points' distances to a pivot
differ is the least distance the points can have. Entries are tried in order
of that bound, until it exceeds the nearest distance found, all in exact whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.llm.vectors import matrix, whole_vectors
from weatherlens.plans import guarded_broadcast, scratch_path

PARTS = 16
ENTRIES = 64  # of each codebook, 256 at most
ROUNDS = 2
PIVOTS = 4  # for each part
# Relative error allowed for in distances that are kept in single precision.
_SLACK = 1e-6
_UNSET = np.iinfo(np.int64).max


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of `a` to every row of `b`."""
    return ((a[:, None, :].astype(np.int64) - b[None, :, :]) ** 2).sum(axis=2)


def choose_pivots(points: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to `n` points that lie far from each other: the first one, then always the one farthest from those chosen."""
    chosen = [0]
    while len(chosen) < min(n, len(points)):
        chosen.append(int(squared_distances(points, points[chosen]).min(axis=1).argmax()))
    return points[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each part's nearest entry, ties to the lower number.

    `to_pivots` holds each part's distance to each pivot.
    """
    between = np.sqrt(squared_distances(entries, pivots)).astype(np.float32)
    bounds = np.zeros((len(parts), len(entries)), np.float32)
    for pivot in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, pivot, None] - between[None, :, pivot]), out=bounds)
    bounds -= _SLACK * (to_pivots.max(axis=1, keepdims=True) + between.max())
    nearest, number = np.full(len(parts), _UNSET), np.full(len(parts), len(entries))
    rows = np.arange(len(parts))  # those whose search goes on, as in `bounds`
    while len(rows):
        own = np.arange(len(rows))
        tried = bounds.argmin(axis=1)
        open_rows = bounds[own, tried] <= np.sqrt(nearest[rows])
        rows, tried, bounds = rows[open_rows], tried[open_rows], bounds[open_rows]
        distance = ((parts[rows] - entries[tried]) ** 2).sum(axis=1)
        better = (distance < nearest[rows]) | ((distance == nearest[rows]) & (tried < number[rows]))
        nearest[rows[better]], number[rows[better]] = distance[better], tried[better]
        bounds[np.arange(len(rows)), tried] = np.inf
    return number, nearest


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of a batch's vectors, and the number and squared distance of each part's nearest entry, by part position and row."""
    parts = matrix(batch.column(2)).astype(np.int64).reshape(batch.num_rows, len(codebooks), -1).swapaxes(0, 1)
    to_pivots = matrix(batch.column(3)).reshape(batch.num_rows, len(codebooks), -1).swapaxes(0, 1)
    found = [nearest_entries(*own) for own in zip(parts, to_pivots, codebooks, pivots, strict=True)]
    return parts, np.stack([number for number, _ in found]), np.stack([distance for _, distance in found])


def _with_pivot_distances(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = matrix(batch.column(2)).reshape(batch.num_rows, len(pivots), -1)
            far = np.stack([squared_distances(parts[:, i], pivots[i]) for i in range(len(pivots))], axis=1)
            cells = np.sqrt(far).astype(np.float32).reshape(-1)
            starts = np.arange(batch.num_rows + 1, dtype=np.int32) * (pivots.shape[0] * pivots.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(starts), pa.array(cells))], ["vec_id", "kept", "whole", "to_pivots"])

    return run


def _entry_sums(codebooks: np.ndarray, pivots: np.ndarray):
    """Per task, one row for each entry that parts went to: their number and sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            parts, numbers, _ = _assigned(batch, codebooks, pivots)
            for position, own in enumerate(numbers):
                np.add.at(sums[position], own, parts[position])
                counts[position] += np.bincount(own, minlength=codebooks.shape[1])
        position, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(position), pa.array(entry), pa.array(counts[position, entry]), pa.array(list(sums[position, entry]), pa.list_(pa.int64()))], ["position", "entry", "n", "total"]
        )

    return run


def _codes(codebooks: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, numbers, distances = _assigned(batch, codebooks, pivots)
            codes = [row.tobytes() for row in numbers.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.binary()), pa.array(distances.sum(axis=0))], ["vec_id", "label", "code", "error"])

    return run


def compress_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str | None = None, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as whole numbers by part, entry and position.

    Codes come as vec_id, label, code (one byte for each part) and error, the
    squared distance between a vector and what its code stands for. Vectors are scaled
    and chosen as `whole_vectors` does. Codebooks start from the vectors with the
    smallest ids; rows without an id come after all others, and equal ids go by their vectors.
    Repeated rows count each time, and an entry that no part goes to stays as it is.
    An empty table has no codes and empty codebooks.
    """
    spark = rows.sparkSession
    whole = whole_vectors(rows, id_col, vector_col, label_col, parts)
    first = whole.select("vec_id", "whole").orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).collect()
    if not first:
        label = whole.schema["kept"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id long, label {label}, code binary, error long"), np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([row["whole"] for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    pivots = np.stack([choose_pivots(book) for book in codebooks])
    stored = scratch_path(spark, "pivot-distances")
    whole.mapInArrow(_with_pivot_distances(pivots), f"{whole.schema.toDDL()}, to_pivots array<float>").write.parquet(stored)
    vectors = spark.read.parquet(stored)
    for _ in range(rounds):
        sums = vectors.mapInArrow(_entry_sums(codebooks, pivots), "position long, entry long, n long, total array<long>")
        totals = [F.sum(F.col("total")[i]) for i in range(codebooks.shape[2])]
        codebooks = codebooks.copy()
        for position, entry, n, *total in sums.groupBy("position", "entry").agg(F.sum("n"), *totals).collect():  # one row for each entry
            codebooks[position, entry] = [value // n for value in total]
    label = vectors.schema["kept"].dataType.simpleString()
    return vectors.mapInArrow(_codes(codebooks, pivots), f"vec_id long, label {label}, code binary, error long"), codebooks


def restored(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector, in whole numbers, that a code stands for."""
    return codebooks[np.arange(len(codebooks)), list(code)].ravel()


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's code and error, with the error of its label and a digest of the codebooks."""
    found, codebooks = compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), label_col="label")
    stored = scratch_path(spark, "vector-codes")
    found.write.parquet(stored)
    codes = spark.read.parquet(stored)
    labels = codes.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(guarded_broadcast(labels), F.col("label").eqNullSafe(F.col("own_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
