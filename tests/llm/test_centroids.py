"""Whole-number clustering against plain Python on small rows."""

from __future__ import annotations

import math
import random
from hashlib import sha256

from lakeforge.llm.centroids import cluster, clustered_embeddings


def brute(rows, count, turns, size):
    kept = [(k, [math.floor(256 * x) for x in v]) for k, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centers = [v for _, v in sorted(kept, key=lambda r: (sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:count]]

    def place():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers)) for _, v in kept]

    for _ in range(turns):
        near = place()
        for j in range(len(centers)):
            own = [v for (_, v), (_, k) in zip(kept, near) if k == j]
            if own:
                centers[j] = [sum(c) // len(own) for c in zip(*own)]
    return sorted((k, j, d) for (k, _), (d, j) in zip(kept, place())), centers


def test_clusters_equal_plain_python(spark):
    chance = random.Random(3)
    rows = [(i, [chance.gauss(0, 1) for _ in range(4)]) for i in range(200)]
    rows += [(i, [0.5, -0.5, 0.25, 1.0]) for i in range(200, 300)] + [rows[0]] * 2  # copies and repeated rows
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan] * 4), (905, [math.inf] * 4)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cluster int")
    for count, turns in ((7, 5), (1, 2), (400, 3)):
        placed, centers = cluster(table, count, turns, size=4)
        wanted, wanted_centers = brute(rows, count, turns, 4)
        assert sorted(map(tuple, placed.collect())) == wanted and centers.tolist() == wanted_centers
    assert cluster(table.where("vec_id >= 900"), size=4)[0].count() == 0


def test_clusters_of_all_embeddings(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    wanted, centers = brute(rows, 40, 5, 64)
    found = clustered_embeddings(spark, sf0001).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == wanted
    assert {r.inertia for r in found} == {sum(d for _, _, d in wanted)}
    assert {(r.cluster, r.centroid_sha256) for r in found} == {
        (j, sha256(",".join(map(str, centers[j])).encode()).hexdigest()) for _, j, _ in wanted}
