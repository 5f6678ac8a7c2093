"""Approximate nearest neighbours by inner product, over low-dimensional stable projections.

Vectors get one more component that makes all their lengths equal, which turns the
largest inner product into the smallest distance. Gaussian projections to a
few dimensions keep distances in this sense: the squared projected distance
over the squared true one follows a chi-square distribution. A kd-tree over
the projections hands out leaves in order of projected distance; their
vectors are verified with the true product. A query stops once a vector nearer than
its worst kept neighbour would hardly ever lie as far out as the next leaf.

The top of the tree deals vectors to the tasks, one cell or a piece of one each. A query
first searches the cell nearest to it. With the neighbours found there,
the same stopping test tells which other cells it must visit at all.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlens.llm.samples import hashed_sample
from weatherlens.llm.vectors import matrix

NEIGHBOURS = 20
DIMENSIONS = 8  # even, so that the chi-square tail has a closed form
MISS_CHANCE = 0.02  # chance at which an unseen nearer vector is given up
LEAF_ROWS = 512
PART_ROWS = 8192  # vectors that a task indexes at once
# The top of the tree is split at the medians of a sample; larger cells are dealt in pieces.
MOST_CELLS = 4096
SAMPLE_ROWS = 1 << 15
SEED = 7

_ROUTED = 1024  # queries compared with all cells at once
_FOUND = "query_id long, vec_id long, score double"


def chi_square_tail(x: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Chance that a chi-square variable of an even number of dimensions is at least x."""
    half, term, total = x / 2, np.ones_like(x), np.ones_like(x)
    for i in range(1, dimensions // 2):
        term = term * half / i
        total = total + term
    return np.exp(-half) * total


def project(vectors: np.ndarray, longest: float | None = None) -> np.ndarray:
    """Projections of vectors that are first brought to the length `longest`; those of queries if it is None."""
    directions = np.random.default_rng(SEED).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
    points = vectors @ directions[:-1]
    if longest is None:
        return points
    rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return points + rest[:, None] * directions[-1]


def box_gaps(targets: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every target to every box."""
    gaps = np.zeros((len(targets), len(low)))
    for i in range(targets.shape[1]):
        own = targets[:, i, None]
        gaps += np.maximum(np.maximum(low[:, i] - own, own - high[:, i]), 0) ** 2
    return gaps


def may_hold_nearer(gaps: np.ndarray, worst: np.ndarray, miss_chance: float = MISS_CHANCE) -> np.ndarray:
    """The stopping test: whether a vector within the squared distance `worst` may well be projected as far away as `gaps`."""
    return chi_square_tail(gaps / np.maximum(worst, 1e-12)) >= miss_chance


def kd_leaves(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of each leaf: halves at the median of the widest dimension until they are small."""
    leaves, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


class Index:
    """The vectors of one part, all equally long, in the leaves of a kd-tree over their projections.

    `longest` is at least the length of every vector in the whole table.
    Copies of a vector are verified once; their k + 1 smallest ids are all that a list of k can need.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, longest: float):
        self.vectors, which = np.unique(vectors, axis=0, return_inverse=True)
        self.k, self.longest, self.copies = k, longest, defaultdict(list)
        for row in np.lexsort((ids, which.ravel())):
            own = self.copies[which.ravel()[row]]
            if len(own) <= k and (not own or own[-1] != ids[row]):
                own.append(ids[row])
        points = project(self.vectors, longest)
        self.leaves = kd_leaves(points)
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def search(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Row numbers of each query's k + 1 best vectors with an inner product above `least`; -1 fills up short lists."""
        gaps = box_gaps(project(queries), self.low, self.high)
        order = np.argsort(gaps, axis=1, kind="stable")
        nearest_first = np.take_along_axis(gaps, order, axis=1)
        n = self.k + 1
        best = np.repeat(least[:, None], n, axis=1)
        found = np.full((len(queries), n), -1, np.int64)
        fixed = self.longest**2 + np.einsum("ij,ij->i", queries, queries)
        unfinished = np.arange(len(queries))
        for step in range(len(self.leaves)):
            worst = fixed[unfinished] - 2 * best[unfinished].min(axis=1)  # squared distance of the worst kept neighbour
            unfinished = unfinished[may_hold_nearer(nearest_first[unfinished, step], worst)]
            if not len(unfinished):
                break
            visits = order[unfinished, step]
            for leaf in np.unique(visits):
                asking, rows = unfinished[visits == leaf], self.leaves[leaf]
                scores = np.hstack([best[asking], queries[asking] @ self.vectors[rows].T])
                names = np.hstack([found[asking], np.broadcast_to(rows, (len(asking), len(rows)))])
                kept = np.argpartition(-scores, n - 1, axis=1)[:, :n]
                best[asking] = np.take_along_axis(scores, kept, axis=1)
                found[asking] = np.take_along_axis(names, kept, axis=1)
        return found

    def neighbours(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray) -> Iterator[list[tuple[float, int]]]:
        """For each query up to k pairs of negative inner product and id, nearest first; its own id is left out."""
        for query, target, near in zip(query_ids.tolist(), queries, self.search(queries, least), strict=True):
            near = near[near >= 0]
            scores = (self.vectors[near] * target).sum(axis=1)  # summed alike for every pair, so equal vectors tie exactly
            yield sorted((-score, int(i)) for score, row in zip(scores.tolist(), near.tolist(), strict=True) for i in self.copies[row] if i != query)[: self.k]


def _by_length(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length of vectors, with the row numbers and the matrix of those that have it."""
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield size, rows, matrix(vectors.take(pa.array(rows)))


def _projections(vectors: pa.ListArray, longest: float | None = None) -> np.ndarray:
    points = np.zeros((len(vectors), DIMENSIONS))
    for _, rows, own in _by_length(vectors):
        points[rows] = project(own, longest)
    return points


def split_at_medians(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The widest dimension and its median for each inner node of a kd-tree; node i has the children 2i and 2i + 1."""
    dimensions, medians = np.zeros(1 << depth, np.int64), np.full(1 << depth, np.inf)
    waiting = {1: points}
    for node in range(1, 1 << depth):
        own = waiting.pop(node)
        above = np.zeros(len(own), bool)
        if len(own):
            dimensions[node] = np.argmax(np.ptp(own, axis=0))
            medians[node] = np.median(own[:, dimensions[node]])
            above = own[:, dimensions[node]] > medians[node]
        waiting[2 * node], waiting[2 * node + 1] = own[~above], own[above]
    return dimensions, medians


def cell_numbers(points: np.ndarray, dimensions: np.ndarray, medians: np.ndarray) -> np.ndarray:
    """The cell that each point falls into, by the splits of `split_at_medians`."""
    node = np.ones(len(points), np.int64)
    for _ in range(len(medians).bit_length() - 1):
        node = 2 * node + (points[np.arange(len(points)), dimensions[node]] > medians[node])
    return node - len(medians)


def _piece(ids: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """A piece for each id, evenly and always the same."""
    return ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % pieces


def _lists(cells: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]), pa.array(cells.ravel()))


def _points(rows: DataFrame, longest: float, splits: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """vec_id, cell and projection of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _projections(batch.column(1), longest)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cell_numbers(points, *splits)), _lists(points)], ["vec_id", "cell", "point"])

    return rows.select("vec_id", "vector").mapInArrow(run, "vec_id long, cell long, point array<double>")


class Cells:
    """The top of the tree: how it splits the vectors of a table, the box around each cell, and its pieces."""

    def __init__(self, rows: DataFrame, n_rows: int, longest: float):
        self.longest = longest
        depth = max(0, math.ceil(math.log2(min(MOST_CELLS, max(1, n_rows / PART_ROWS)))))
        one_cell = split_at_medians(np.zeros((0, DIMENSIONS)), 0)
        self.splits = one_cell
        if depth:
            sample = hashed_sample(rows.select("vec_id", "vector"), SAMPLE_ROWS, n_rows, "vec_id")
            self.splits = split_at_medians(np.array([r["point"] for r in _points(sample, longest, one_cell).select("point").collect()]).reshape(-1, DIMENSIONS), depth)
        sides = [side(F.col("point")[i]) for side in (F.min, F.max) for i in range(DIMENSIONS)]
        held = _points(rows, longest, self.splits).groupBy("cell").agg(F.count(F.lit(1)), *sides).orderBy("cell").collect()  # one row for each cell
        boxes = np.array([r[2:] for r in held], float).reshape(len(held), 2, DIMENSIONS)
        self.low, self.high = boxes[:, 0], boxes[:, 1]
        self.pieces = np.array([-(-r[1] // PART_ROWS) for r in held], np.int64)
        self.first = np.cumsum(self.pieces) - self.pieces  # the number of each cell's first part
        self.place = np.zeros(1 << depth, np.int64)  # of each cell among those that hold vectors
        self.place[[r[0] for r in held]] = np.arange(len(held))

    def parts_of_rows(self, ids: np.ndarray, vectors: pa.ListArray) -> np.ndarray:
        cell = self.place[cell_numbers(_projections(vectors, self.longest), *self.splits)]
        return self.first[cell] + _piece(ids, self.pieces[cell])

    def home_parts(self, ids: np.ndarray, vectors: pa.ListArray) -> np.ndarray:
        """One part of the cell nearest to each query."""
        targets = _projections(vectors)
        cell = np.concatenate([box_gaps(targets[i : i + _ROUTED], self.low, self.high).argmin(axis=1) for i in range(0, len(ids), _ROUTED)])
        return self.first[cell] + _piece(ids, self.pieces[cell])

    def open_parts(self, vectors: pa.ListArray, least: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, all parts that may hold a vector with an inner product above `least`."""
        targets, lengths = _projections(vectors), np.zeros(len(vectors))
        for _, rows, own in _by_length(vectors):
            lengths[rows] = np.einsum("ij,ij->i", own, own)
        worst = self.longest**2 + lengths - 2 * least
        owner = np.repeat(np.arange(len(self.pieces)), self.pieces)
        for i in range(0, len(targets), _ROUTED):
            for cells in may_hold_nearer(box_gaps(targets[i : i + _ROUTED], self.low, self.high), worst[i : i + _ROUTED, None]):
                yield np.flatnonzero(cells[owner])


def _sent(cells: Cells, asks: bool, home: bool = False):
    """Vectors with the parts that they belong to, or that they ask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            if not len(ids):
                continue
            if asks and not home:
                parts = pa.array(cells.open_parts(vectors, batch.column(2).to_numpy()), pa.list_(pa.int64()))
            else:
                parts = _lists((cells.home_parts if home else cells.parts_of_rows)(ids, vectors)[:, None])
            yield pa.RecordBatch.from_arrays([parts, *batch.columns], ["parts", *batch.schema.names])

    return run


def _asked(k: int, longest: float, home: bool):
    """Answers the queries of each part, which follow its vectors.

    At home, queries come back with the product that further neighbours must exceed; elsewhere, their neighbours do.
    """

    def answers(indexes: dict[int, Index], queries: pa.RecordBatch) -> pa.RecordBatch:
        ids, least = queries["vec_id"].to_numpy(), queries["least"].to_numpy().copy()
        out: tuple[list, list, list] = ([], [], [])
        for size, rows, targets in _by_length(queries["vector"]):
            if size not in indexes:
                continue
            slack = 1e-9 * longest * np.sqrt(np.einsum("ij,ij->i", targets, targets))  # so that rounding and ties lose nothing
            for row, spare, listed in zip(rows.tolist(), slack.tolist(), indexes[size].neighbours(ids[rows], targets, least[rows]), strict=True):
                if home:
                    least[row] = -listed[-1][0] - spare if len(listed) == k else -np.inf
                else:
                    out[0].extend([ids[row]] * len(listed))
                    out[1].extend(i for _, i in listed)
                    out[2].extend(-score for score, _ in listed)
        if home:
            return pa.RecordBatch.from_arrays([queries["vec_id"], queries["vector"], pa.array(least)], ["vec_id", "vector", "least"])
        return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, indexes = None, [], None
        for batch in batches:
            parts, asks = batch["part"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(2 * parts + asks, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(parts)]):
                if parts[start] != part:
                    part, held, indexes = parts[start], [], None
                if not asks[start]:
                    held.append(batch.slice(start, end - start))
                    continue
                if indexes is None:
                    ids, vectors = (pa.concat_arrays([piece[name] for piece in held]) for name in ("vec_id", "vector"))
                    ids = ids.to_numpy()
                    indexes, held = {size: Index(ids[rows], own, k, longest) for size, rows, own in _by_length(vectors)}, []
                yield answers(indexes, batch.slice(start, end - start))

    return run


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score: for each query the k rows of largest inner product, ties to the smaller id.

    A row is no neighbour of the query with its own id. Rows and queries
    take no part if the id or vector is null, or the vector is empty, zero or
    holds a null or non-finite component. Vectors are compared with those of equal length
    only, and rows that repeat an id and its vector count once. Every vector is sent to one task in each
    of two passes, however many queries there are; a query is sent only to parts that the stopping test leaves open.
    """

    def usable(table: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        given = table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where("vec_id is not null and size(vector) > 0")
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return given.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("least", F.lit(float("-inf")))

    rows, queries = usable(rows), usable(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n_rows, longest = rows.agg(F.count(F.lit(1)), F.max(length)).first()
    if not n_rows:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest *= 1 + 1e-9
    cells = Cells(rows, n_rows, longest)

    def sent(table: DataFrame, asks: bool, home: bool = False) -> DataFrame:
        routed = table.mapInArrow(_sent(cells, asks, home), "parts array<long>, vec_id long, vector array<double>, least double")
        return routed.select(F.explode("parts").alias("part"), F.lit(asks).alias("asks"), "vec_id", "vector", "least")

    def ask(table: DataFrame, home: bool, schema: str) -> DataFrame:
        together = sent(rows, False).union(sent(table, True, home)).repartition("part").sortWithinPartitions("part", "asks")
        return together.mapInArrow(_asked(k, longest, home), schema)

    bounded = ask(queries, True, "vec_id long, vector array<double>, least double")
    found = ask(bounded, False, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
