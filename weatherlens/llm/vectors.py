"""Vectors as whole numbers: sums and distances of whole numbers are exact, in whatever order tasks add them up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Scaled components stay below this, so that squared distances fit a 64-bit integer.
LARGEST = 1 << 26


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """The rows of an array column whose arrays are equally long and hold no null."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rounded(vectors: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and their scaled components rounded down, with zeros up to `width`."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)  # a null component reads as NaN
    unusable = np.bincount(np.repeat(np.arange(len(sizes)), sizes), ~(np.abs(scaled) < LARGEST), len(sizes))
    usable = (unusable == 0) & vectors.is_valid().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(sizes), width))
    filled[np.arange(width) < sizes[:, None]] = scaled
    return usable, filled[usable].astype(np.int32)


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, kept_col: str | None = None, multiple: int = 1) -> DataFrame:
    """vec_id, kept and whole, an array with floor(256 * x) for every component x.

    Left out are null vectors and those with a null, infinite or NaN component, or one of
    2^18 and more in size. Vectors shorter than the longest are filled up with
    zeros, all of them to a `multiple` of components. `kept` is the column named so, or null.
    """
    longest = rows.agg(F.max(F.size(vector_col))).first()[0] or 0
    width = multiple * max(1, -(-longest // multiple))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, whole = _rounded(batch.column(2), width)
            chosen = batch.filter(pa.array(usable))
            cells = pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1, dtype=np.int32) * width), pa.array(whole.ravel()))
            yield pa.RecordBatch.from_arrays([chosen.column(0), chosen.column(1), cells], ["vec_id", "kept", "whole"])

    kept = F.lit(None).cast("int") if kept_col is None else F.col(kept_col)
    given = rows.select(F.col(id_col).cast("long").alias("vec_id"), kept.alias("kept"), F.col(vector_col).alias("vector"))
    return given.mapInArrow(run, f"vec_id long, kept {given.schema['kept'].dataType.simpleString()}, whole array<int>")
