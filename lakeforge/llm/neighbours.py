"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots.  Each pivot has an inverted file of the
vectors that rank it among their nearest, with the rank.  A query adds up, over its own nearest
pivots' files, how early both rank a pivot, which orders the vectors by the footrule distance of the
two rankings.  The best of them are ranked anew by inner product on the original components.

Equal vectors are indexed once, with the ids of their rows, so that copies crowd out neither other vectors
nor other pivots.  Vectors get one more component that brings all to the same length, so that the nearest direction is
the one with the largest inner product.  Queries and vectors of one length are dealt to blocks of bounded size, each with pivots
drawn from its own vectors by their hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.llm.vectors import matrix, unit, usable
from lakeforge.session import checkpoint_root

PIVOTS = 256
NEAREST = 64  # pivots that a vector's representation keeps
SHARE = 0.12  # of a block's vectors that are ranked anew
LEAST = 500
QUERIES, VECTORS = 2_000, 10_000  # of a block


class PivotFiles:
    """Inverted files of one block of vectors."""

    def __init__(self, lifted: np.ndarray, pivots: np.ndarray):
        self.pivots, self.size = pivots, len(lifted)
        near, keep = self.order(lifted), min(NEAREST, len(pivots))
        by_pivot = np.argsort(near, axis=None, kind="stable")
        self.rows, ranks = np.divmod(by_pivot, keep)
        self.weights = (keep - ranks).astype(np.int32)
        self.ends = np.searchsorted(near.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def order(self, lifted: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(lifted @ self.pivots.T), axis=1, kind="stable")[:, :NEAREST]

    def candidates(self, near: np.ndarray, count: int) -> np.ndarray:
        """Vectors with the smallest footrule distance to a query with these nearest pivots.  Up to a
        constant, half of that distance is less by the smaller weight of each shared pivot."""
        if count >= self.size:
            return np.arange(self.size)
        score = np.zeros(self.size, np.int32)
        for rank, pivot in enumerate(near):
            file = slice(self.ends[pivot], self.ends[pivot + 1])
            score[self.rows[file]] += np.minimum(self.weights[file], len(near) - rank)
        return np.argpartition(-score, count)[:count]


def _lift(rows: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(1)
    return np.c_[rows, np.sqrt(squares.max() - squares)] / np.sqrt(squares.max())


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows of ``vectors`` found nearest to each of ``queries``
    by inner product, both ``vec_id, embedding``; ties go to the smaller vec_id.

    A row is never its own neighbour.  Unusable vectors (see :func:`lakeforge.llm.vectors.usable`)
    take no part.  Of queries with the same id one is searched; repeated vectors are neighbours each.
    """
    checkpoint_root(vectors.sparkSession)
    rows = usable(vectors.select("vec_id", "embedding")).withColumn("embedding", F.col("embedding").cast("array<double>")).withColumn(
        "node", F.xxhash64("embedding")).checkpoint()
    # a query needs k of a vector's ids at most, besides its own
    ids = (rows.groupBy("node", "vec_id").agg(F.count(F.lit(1)).alias("times"))
           .withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))).where(F.col("place") <= k + 1)
           .groupBy("node").agg(F.flatten(F.collect_list(F.array_repeat("vec_id", F.least("times", F.lit(k)).cast("int")))).alias("ids")))
    nodes = rows.groupBy("node").agg(F.first("embedding").alias("embedding")).join(ids, "node").checkpoint()
    asked = usable(queries.select("vec_id", "embedding")).dropDuplicates(["vec_id"]).withColumn(
        "embedding", F.col("embedding").cast("array<double>")).checkpoint()

    def search(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")  # vectors carry their hash there
        is_query = block["query"].to_numpy()
        data = matrix(block["embedding"])
        own, own_ids = data[~is_query], block["ids"][~is_query].to_list()
        found: list[Sequence] = []
        if len(own) and is_query.any():
            lifted = _lift(own)
            files = PivotFiles(lifted, lifted[:PIVOTS])
            asking = data[is_query]
            for query, name, near in zip(asking, block["vec_id"][is_query], files.order(np.c_[unit(asking), np.zeros(len(asking))])):
                at = files.candidates(near, max(LEAST, int(SHARE * len(own))))
                score = own[at] @ query
                if len(at) > k + 1:  # one may have no id but the query's
                    kept = score >= np.partition(score, len(score) - k - 1)[len(score) - k - 1]
                    at, score = at[kept], score[kept]
                ids = np.concatenate([own_ids[i] for i in at])
                score = np.repeat(score, [len(own_ids[i]) for i in at])[ids != name]
                ids = ids[ids != name]
                best = np.lexsort((ids, -score))[:k]
                found.append((np.full(len(best), name), ids[best], score[best]))
        parts = [np.concatenate(p) for p in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), parts))).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    across, down = -(-asked.count() // QUERIES) or 1, -(-nodes.count() // VECTORS) or 1
    dealt = (asked.select(F.lit(True).alias("query"), "vec_id", F.lit(None).cast(nodes.schema["ids"].dataType).alias("ids"), "embedding",
                          F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(across)).alias("i"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(down - 1).cast("bigint"))).alias("j"))
             .unionByName(nodes.select(F.lit(False).alias("query"), F.col("node").alias("vec_id"), "ids", "embedding",
                                       F.pmod("node", F.lit(down)).alias("j"),
                                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(across - 1).cast("bigint"))).alias("i"))))
    found = dealt.groupBy(F.size("embedding"), "i", "j").applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every one whose id is divisible by 20:
    query_id, rank, vec_id, score."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
