"""Nearest neighbours against a full search."""

from __future__ import annotations

import numpy as np

from lakeforge.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<double>"


def full_search(vectors, query, k):
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query]
    return order[:k]


def test_recall_against_full_search(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(40, 24))
    vectors = centers[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 24)) * 0.6
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = nearest(rows, rows.where("vec_id % 60 = 0"), 20).collect()
    assert len(found) == 100 * 20
    hits = sum(len(set(full_search(vectors, q, 20)) & {r.vec_id for r in found if r.query_id == q}) for q in range(0, 6000, 60))
    assert hits / len(found) >= 0.9
    for r in found[:200]:
        assert np.isclose(r.score, vectors[r.query_id] @ vectors[r.vec_id])


def test_a_third_of_the_vectors_are_equal(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(40, 24))
    vectors = centers[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 24)) * 0.6
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    copies = np.sort(rng.permutation(6000)[:2000])
    vectors[copies] = vectors[copies[0]]
    rows = spark.createDataFrame([(int(i), vectors[i].tolist()) for i in rng.permutation(6000)], SCHEMA)
    found = {}
    for r in nearest(rows, rows.where("vec_id % 30 = 0"), 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    same = set(copies.tolist())
    for q in same & set(found):
        assert found[q] == [i for i in copies[:21].tolist() if i != q][:20]
    others = set(found) - same
    assert sum(len(set(full_search(vectors, q, 20)) & set(found[q])) for q in others) >= 0.9 * 20 * len(others)


def test_ties_unusable_vectors_and_few_candidates(spark):
    rows = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [float("inf"), 1.0]), (7, [None, 1.0]),
         (8, [-1.0, 0.0])], SCHEMA)
    found = nearest(rows, rows.where("vec_id in (1, 4, 5)"), 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 8, -1.0)]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest(empty, empty).count() == 0


def test_ids_and_components_of_any_size(spark):
    first = 1 << 60
    rows = [(first + i, [1.0 + i, 3.2e38]) for i in range(3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(table, table, k=2).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(a, b) for a, _ in rows for b, _ in rows if a != b}


def test_vectors_are_compared_with_those_of_their_length(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 2.0]), (3, [1.0, 0.0, 5.0]), (4, [2.0, 0.0, 1.0]), (5, [1.0]), (6, [3.0, 1.0])], SCHEMA)
    found = nearest(rows, rows).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        (1, 6, 3.0), (1, 2, 1.0), (2, 6, 5.0), (2, 1, 1.0), (3, 4, 7.0), (4, 3, 7.0), (6, 2, 5.0), (6, 1, 3.0)]
