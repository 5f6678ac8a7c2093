"""Whitening: vectors are turned and scaled so that their components are uncorrelated and vary alike.

The covariance is summed up over the cluster. Its eigenvectors are first taken in single
precision, which is fast for long vectors, and then refined in double precision by
Ogita and Aishima's iteration, which needs matrix products only. Where eigenvalues lie too close
together for it, the small problem within their common space is solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.llm.vectors import matrix, whole_vectors
from weatherlens.plans import scratch_path

COMPONENTS = 4
# Refinement ends when a step changes no eigenvector by more than this, or after so many steps; each squares the error.
PRECISION = 1e-14
STEPS = 12
# Eigenvalues closer than this share of the largest one are always solved together: rounding would disturb their corrections.
CLUSTER = 1e-6


def _sub_solved(values: np.ndarray, vectors: np.ndarray, covariance: np.ndarray, limit: float) -> np.ndarray:
    """Eigenvectors with those of each run of close eigenvalues turned within the space they span."""
    order = np.argsort(values)
    turned = vectors.copy()
    for group in np.split(order, np.nonzero(np.diff(values[order]) > limit)[0] + 1):
        if len(group) > 1:
            own = vectors[:, group]
            inner = own.T @ (covariance @ own - values[group].mean() * own)  # without the common part, small differences count
            turned[:, group] = own @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return turned


def eigenvectors(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = np.abs(covariance).max() or 1.0
    scaled = covariance / size
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(float)
    norm = np.linalg.norm(scaled, 2)
    for _ in range(STEPS):
        skew = np.eye(len(scaled)) - vectors.T @ vectors
        inner = vectors.T @ scaled @ vectors
        inner = (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(skew))
        limit = max(CLUSTER * norm, 2 * (np.linalg.norm(inner - np.diag(values), 2) + norm * np.linalg.norm(skew, 2)))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= limit
        change = np.where(close, skew / 2, (inner + values[None, :] * skew) / np.where(close, 1, gaps))
        vectors = _sub_solved(values, vectors + vectors @ change, scaled, limit)
        if np.abs(change).max() <= PRECISION:
            break
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]


class Whitening(NamedTuple):
    """What turns a vector of whole numbers into whitened components."""

    n: int  # distinct vectors it was fitted to
    sums: list[int]  # of each dimension over them
    turn: np.ndarray  # by dimension and component: unit eigenvectors over the square root of their eigenvalues, NaN without variance
    explained: list[float | None]  # each component's share of the variance

    def whiten(self, whole: np.ndarray) -> np.ndarray:
        return (whole - np.array([total / self.n for total in self.sums])) @ self.turn


def _covariance(rows: DataFrame, n: int, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance, over `n` rows, of what `centred` makes of their vectors: `size` components with mean 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = centred(matrix(batch.column(0)))
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], ["line", "total"])

    lines = rows.select("whole").mapInArrow(run, "line int, total array<double>").groupBy("line")
    found = np.zeros((size, size))
    for line, *total in lines.agg(*[F.sum(F.col("total")[i]) for i in range(size)]).collect():
        found[line] = total
    return found / n


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float | None]:
    """Whitening for the table's `whole` vectors, each distinct one counted once, and its largest error.

    The error is measured on those vectors: how far the covariance of the whitened
    components is from the identity. Components without variance have none. An empty table gives (None, None).
    """
    spark = vectors.sparkSession
    stored = scratch_path(spark, "distinct-vectors")
    vectors.select("whole").distinct().write.parquet(stored)
    distinct = spark.read.parquet(stored)
    width = distinct.agg(F.max(F.size("whole"))).first()[0]
    if width is None:
        return None, None
    n, *sums = distinct.agg(F.count(F.lit(1)), *[F.sum(F.col("whole")[i]) for i in range(width)]).first()
    mean = np.array([total / n for total in sums])
    covariance = _covariance(distinct, n, width, lambda whole: whole - mean)
    values, turns = eigenvectors((covariance + covariance.T) / 2)
    values, turns = values[:components], turns[:, :components]
    turns = turns * np.where(turns[np.abs(turns).argmax(axis=0), np.arange(len(values))] < 0, -1, 1)
    variance = np.trace(covariance)
    varies = values > variance * width * np.finfo(float).eps
    turn = np.where(varies, turns / np.sqrt(np.where(varies, values, 1)), np.nan)
    model = Whitening(n, sums, turn, [float(value / variance) if variance else None for value in values])
    if not varies.any():
        return model, None
    whitened = _covariance(distinct, n, int(varies.sum()), lambda whole: model.whiten(whole)[:, varies])
    return model, float(np.abs(whitened - np.eye(len(whitened))).max())


def whiten_vectors(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (an array of components) for each of the `whole` vectors.

    `deviation` is the sum over dimensions of (n * x - S)^2, with S the dimension's
    sum over the n fitted vectors: exact, and null if it exceeds a 64-bit integer.
    Components without variance are null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = matrix(batch.column(1)).astype(np.int64)
            off = whole * model.n - np.array(model.sums)
            exact = (off * off).sum(axis=1)  # wraps round on the way, but is right if the result fits
            fits = (off.astype(float) ** 2).sum(axis=1) < 2.0**63
            cells = model.whiten(whole)
            starts = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1])
            whitened = pa.ListArray.from_arrays(starts, pa.array(cells.ravel(), mask=np.isnan(cells.ravel())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(exact, mask=~fits), whitened], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "whole").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding, one row for each."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")
    model, error = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = whiten_vectors(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*[F.lit(share).cast("double") for share in model.explained])
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
