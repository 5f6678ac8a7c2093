"""Vector codes and whitening against plain numpy versions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from weatherlens.llm import vector_codes, whitening
from weatherlens.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<double>, whole string, code int"
UNUSABLE = [(-1, None), (-2, [None] + [1.0] * 7), (-3, [float("nan")] + [1.0] * 7), (-4, [1.0] * 7 + [float("-inf")]), (-5, [1e30] + [1.0] * 7)]


def _table(spark, rows):
    """Rows of (id, vector) beside columns named like the operators' own."""
    return spark.createDataFrame([(i, v, "own", 1) for i, v in rows], SCHEMA).repartition(5)


def _whole(vectors):
    return np.floor(256 * np.array(vectors)).astype(int)


def _plain_codes(whole: np.ndarray, parts: int, entries: int, rounds: int):
    cut = whole.reshape(len(whole), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        distances = np.stack([((cut[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)], axis=1)
        codes = distances.argmin(axis=2)
        for p, k in np.ndindex(books.shape[:2]):
            if step < rounds and (codes[:, p] == k).any():
                books[p, k] = cut[codes[:, p] == k, p].sum(axis=0) // (codes[:, p] == k).sum()
    return codes, distances.min(axis=2).sum(axis=1), books


def test_codes_equal_a_full_search_with_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (400, 8)) / 256  # few values, so many distances tie
    rows = list(enumerate(vectors.tolist())) + [(7, vectors[7].tolist())] * 3
    codes, errors, books = _plain_codes(_whole([v for _, v in sorted(rows)]), 4, 16, 2)
    table, found_books = vector_codes.compress_vectors(_table(spark, rows + UNUSABLE), parts=4, entries=16)
    found = sorted((r["vec_id"], list(r["code"]), r["error"]) for r in table.collect())
    assert found == [(i, code, error) for (i, _), code, error in zip(sorted(rows), codes.tolist(), errors.tolist(), strict=True)]
    assert (found_books == books).all()
    assert ((vector_codes.restored(bytes(found[0][1]), books) - _whole(vectors[0])) ** 2).sum() == found[0][2]


def test_pruned_search_equals_all_distances():
    rng = np.random.default_rng(2)
    for spread in (1, 30, 1 << 20):
        parts, entries = (rng.integers(-spread, spread + 1, (n, 3)) for n in (500, 40))
        pivots = vector_codes.choose_pivots(entries)
        distances = vector_codes.squared_distances(parts, entries)
        to_pivots = np.sqrt(vector_codes.squared_distances(parts, pivots)).astype(np.float32)
        number, nearest = vector_codes.nearest_entries(parts, to_pivots, entries, pivots)
        assert (number == distances.argmin(axis=1)).all() and (nearest == distances.min(axis=1)).all()


def test_few_short_and_no_vectors(spark):
    table, books = vector_codes.compress_vectors(_table(spark, [(2, [1.0]), (1, [0.5, 2.0]), (None, [0.0, 0.0])]), parts=4)
    assert books.shape == (4, 3, 1)  # filled up with zeros to four components
    assert sorted((r["vec_id"] or 9, r["error"]) for r in table.collect()) == [(1, 0), (2, 0), (9, 0)]
    for rows in ([], UNUSABLE):
        table, books = vector_codes.compress_vectors(_table(spark, rows))
        assert table.count() == 0 and books.size == 0


def test_errors_add_up_by_label_and_null_labels_are_one(spark, odd_dir):
    found = vector_codes.embedding_codes(spark, odd_dir).toPandas().set_index("vec_id")
    labels = spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "label").toPandas().drop_duplicates().set_index("vec_id").loc[found.index, "label"]
    assert found["codebooks_sha256"].nunique() == 1
    assert (found.groupby(labels, dropna=False)["error"].transform("sum") == found["label_error"]).all()


def test_whitening_equals_plain_eigenvectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 8)) * [5, 3, 2, 1, 1, 1, 0.5, 0]
    rows = list(enumerate(vectors.tolist())) + [(1000 + i, vectors[0].tolist()) for i in range(200)]  # copies count once
    whole = whole_vectors(_table(spark, rows + UNUSABLE), "vec_id", "embedding")
    model, error = whitening.fit_whitening(whole)
    distinct = np.unique(_whole(vectors), axis=0)
    values, turns = np.linalg.eigh(np.cov(distinct.T, bias=True))
    plain = (_whole([v for _, v in rows]) - distinct.mean(axis=0)) @ turns[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = whitening.whiten_vectors(whole, model).orderBy("vec_id").collect()
    got = np.array([r["whitened"] for r in found])
    assert np.allclose(got * np.sign((got * plain).sum(axis=0)), plain, atol=1e-9) and error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert [r["deviation"] for r in found] == ((len(distinct) * _whole([v for _, v in rows]) - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_refinement_reaches_double_precision_with_clustered_eigenvalues():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    for values in (np.arange(30.0), np.repeat([1.0, 5.0, 9.0], 10), 1 + 1e-9 * np.arange(30), np.r_[1e6, 1 + 1e-7 * np.arange(29)], np.zeros(30), np.r_[np.zeros(29), 3]):
        matrix = (turn * values) @ turn.T
        found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
        size = max(values.max(), 1)
        assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size
        assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-13
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size


def test_whitening_without_variance_or_rows(spark):
    one = whole_vectors(_table(spark, [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])]), "vec_id", "embedding")
    model, error = whitening.fit_whitening(one)
    assert (model.n, error) == (1, None)
    assert [(r["deviation"], r["whitened"]) for r in whitening.whiten_vectors(one, model).collect()] == [(0, [None, None])] * 3
    assert whitening.fit_whitening(whole_vectors(_table(spark, []), "vec_id", "embedding")) == (None, None)


def test_every_embedding_gets_four_components(spark, odd_dir):
    found = whitening.whitened_embeddings(spark, odd_dir)
    usable = whole_vectors(spark.read.parquet(f"{odd_dir}/embeddings.parquet"), "vec_id", "embedding").count()
    assert found.groupBy("component").count().orderBy("component").collect() == [(i, usable) for i in range(1, 5)]
    assert found.where(F.col("identity_error") > 1e-9).count() == 0
