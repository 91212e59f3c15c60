"""Near-duplicate embeddings by learnt binary codes.

Iterative quantisation learns rotations after which the signs of a vector are a balanced binary code
close to the vector itself.  The codes are cut into chunks, each with a table of its own (multi-index
hashing), and vectors of one label that agree in a whole chunk are compared by cosine on the original
components.  The number of tables follows from how often a bit flips between vectors that are just
similar enough, measured on the sample, and from the share of pairs that may be missed.

Codes are learnt for the most common vector length.  Vectors of other lengths get signs against random planes.

Equal vectors count as one with copies.  Large buckets are compared as a grid of small blocks, which
return counts and spanning links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.llm.buckets import LEFT, RIGHT, cells, spread
from lakeforge.llm.components import connected_components
from lakeforge.llm.vectors import matrix, unit, usable
from lakeforge.session import checkpoint_root

CELL = 1000  # vectors compared at a time
BUCKET = 64  # vectors of the largest label that a bucket should hold


@dataclass
class Codes:
    """Learnt rotations and how their bits are cut into tables."""
    center: np.ndarray
    rotations: list[np.ndarray]
    width: int
    tables: int

    def chunks(self, vectors: np.ndarray) -> np.ndarray:
        """Value of each table's chunk for each vector."""
        bits = np.concatenate([(vectors - self.center) @ r > 0 for r in self.rotations], axis=1)
        bits = bits[:, :self.tables * self.width].reshape(len(vectors), self.tables, self.width)
        return (bits * (1 << np.arange(self.width))).sum(2).astype(np.int32)


def learn_rotation(vectors: np.ndarray, seed: int, steps: int = 25) -> np.ndarray:
    """The rotation that brings centred vectors nearest to the corners of a cube, from a random start."""
    size = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.sign(vectors @ rotation).T @ vectors)
        rotation = (u @ v).T
    return rotation


def tables_needed(flips: float, width: int, missed: float) -> int:
    """Tables in which vectors whose bits differ with chance ``flips`` meet, but for a share ``missed``."""
    meets = max((1 - min(flips, 0.5)) ** width, 1e-6)
    return 1 if meets >= 1 else max(1, math.ceil(math.log(missed) / math.log(1 - meets)))


def random_codes(size: int, width: int, least: float, missed: float) -> Codes:
    """Codes for vectors of ``size`` components from random planes, which need no sample: a plane parts two
    vectors with a chance in proportion to their angle."""
    tables = tables_needed(math.acos(least) / math.pi, width, missed)
    return Codes(np.zeros(size), [np.random.default_rng(size).normal(size=(size, tables * width))], width, tables)


def learn_codes(sample: np.ndarray, rows: int, least: float, missed: float) -> Codes:
    """Codes for ``rows`` vectors of one label, by which at most a share ``missed`` of the pairs with
    cosine ``least`` never meet."""
    vectors = unit(sample)
    center, size = vectors.mean(0), vectors.shape[1]
    noise = np.random.default_rng(3).normal(size=vectors.shape)
    noise = unit(noise - (noise * vectors).sum(1, keepdims=True) * vectors) if size > 1 else np.zeros_like(vectors)
    partner = least * vectors + math.sqrt(1 - least ** 2) * noise
    first = learn_rotation(vectors - center, 0)
    flips = float((((vectors - center) @ first > 0) != ((partner - center) @ first > 0)).mean())
    width = min(max(4, math.ceil(math.log2(max(rows, 1) / BUCKET + 1))), 24)
    tables = tables_needed(flips, width, missed)
    rotations = [first] + [learn_rotation(vectors - center, k) for k in range(1, -(-tables * width // size))]
    return Codes(center, rotations, width, tables)


def _linked(cell: pd.DataFrame, least: float) -> pd.DataFrame:
    """Per left row, how many vectors it links with for the first time in this table; per linked row, the
    smallest row that links within the cell reach."""
    side, nodes, copies = cell["_side"].to_numpy(), cell["node"].to_numpy(), cell["copies"].to_numpy()
    lefts, rights = np.flatnonzero(side & LEFT), np.flatnonzero(side & RIGHT)
    rows, chunks = unit(matrix(cell["embedding"])), np.stack(cell["chunks"].to_list())
    i, j = np.nonzero(rows[lefts] @ rows[rights].T >= least)
    i, j = lefts[i], rights[j]
    new = (nodes[i] != nodes[j]) & ~(chunks[i, :cell["at"].iloc[0]] == chunks[j, :cell["at"].iloc[0]]).any(1)
    i, j = i[new], j[new]
    ends, flat = np.unique(np.r_[nodes[i], nodes[j]], return_inverse=True)
    a, b, root = flat[:len(i)], flat[len(i):], np.arange(len(ends))
    while len(i):
        low = np.minimum(root[a], root[b])
        last = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (root == last).all():
            break
    links = np.bincount(a, copies[j], len(ends)).astype(np.int64)
    return pd.DataFrame({"node": ends, "links": links, "root": ends[root]})


def near_vectors(vectors: DataFrame, least: float = 0.93, missed: float = 1e-4, sample: int = 10_000) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vec_id, embedding, label``.

    Rows link if they share a label and their cosine is at least ``least``.  Rows without a label or a
    usable vector (see :func:`lakeforge.llm.vectors.usable`) link with nothing.  Equal rows link with
    each other.  The codes are learnt from about ``sample`` vectors; all vectors are searched.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select("vec_id", "embedding", "label")
    good = usable(rows.where("label is not null")).withColumn("node", F.xxhash64("label", "embedding"))
    nodes = good.groupBy("node").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"),
                                     F.first("label").alias("label"), F.first("embedding").alias("embedding")).checkpoint()
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    total = nodes.count()
    single = F.lit(None).cast("bigint")
    if total < 2:
        counts = nodes.select("node", F.lit(0).cast("bigint").alias("links"), single.alias("component"))
    else:
        chance = F.shiftrightunsigned(F.xxhash64("node"), 11) / F.lit(float(1 << 53))
        common = nodes.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
        alike = nodes.where(F.size("embedding") == common["size"]).select("embedding", "node")
        learnt = alike.where(chance <= max(sample, 2) / common["count"]) if common["count"] > sample else alike
        codes = learn_codes(matrix(learnt.select("embedding").toPandas()["embedding"]), largest, least, missed)

        def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for size, part in batch.groupby(batch["embedding"].map(len)):
                    own = codes if size == common["size"] else random_codes(size, codes.width, least, missed)
                    yield part.assign(chunks=list(own.chunks(unit(matrix(part["embedding"])))))

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for cell in cells(batches, "key"):
                yield _linked(cell, least)

        kind = nodes.schema["label"].dataType.simpleString()
        coded = nodes.select("node", "copies", "label", "embedding").mapInPandas(
            encode, f"node bigint, copies bigint, label {kind}, embedding array<double>, chunks array<int>").checkpoint()
        posts = coded.select("*", F.posexplode("chunks").alias("at", "value")).withColumn("key", F.xxhash64("label", F.size("embedding"), "at", "value"))
        met = posts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        dealt = spread(posts.join(met, "key"), "key", F.xxhash64("node"), F.col("n"), F.col("n"), F.lit(True), CELL)
        found = (dealt.select("key", "_i", "_j", "_side", "node", "copies", "at", "chunks", "embedding")
                 .mapInPandas(compare, "node bigint, links bigint, root bigint").checkpoint())
        labels = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
        counts = nodes.select("node").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
            labels, "node", "left")
    named = nodes.join(counts, "node").withColumn("group", F.coalesce("component", "node"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    facts = named.join(smallest, "group").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = good.select("vec_id", "node").join(facts, "node").select("vec_id", "n_links", "component_id")
    others = rows.withColumn("node", F.xxhash64("label", "embedding")).join(
        nodes.select("node"), "node", "left_anti").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(others).select("*", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all embeddings with equal labels and a cosine of at least 0.93: vec_id, n_links,
    component_id, kept."""
    return near_vectors(table(spark, root, "embeddings"))
