"""Near-duplicate documents by shingle sets.

Each document's set of word shingles gets a signature of min-hashes, of which a few low bits are
kept.  A multi-index join finds the similar signatures: the first positions are split into chunks,
and two signatures that differ in at most ``GUARANTEED`` of them agree, by the pigeonhole principle,
in some chunk with at most one position wrong.  So each chunk is posted once for every position left
out.  Documents that meet are compared by an odd sketch, a bitmap with the parity of the shingles in
each bin: it differs in no more bits than the sets do in shingles.  Survivors are confirmed on the
whole sets.

Only what can join two components is compared.  A bucket's members are first confirmed against its
smallest one.  In buckets that still hold several components, each component then proposes its most
similar partner, until nothing new links; and last every remaining pair across components is confirmed.
Pairs within a component are never listed, and no link between different components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import col, table
from lakeforge.llm.buckets import LEFT, RIGHT, cells, spread
from lakeforge.llm.components import connected_components
from lakeforge.llm.texts import map_texts
from lakeforge.operators.joins import join_measured
from lakeforge.session import checkpoint_root

CHUNKS, WIDTH = 7, 5  # chunks of a signature and positions in each
GUARANTEED = 2 * CHUNKS - 1  # differing positions under which no pair is missed
POSITIONS = 64  # min-hashes in all; one byte of each is kept for comparing
BINS = 2048  # bits of the odd sketch
PASSES = 3  # of best partners, at most
CELL = 400  # rows compared at a time
FEW_ENDS = 200_000  # ids of documents that may be sent to all tasks
FACTORS = np.random.default_rng(7).integers(1, 1 << 31, POSITIONS, np.uint32) * np.uint32(2) + np.uint32(1)
STEPS = np.random.default_rng(8).integers(1, 1 << 62, 1024, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text, A-Z lower-cased; a text with fewer
    words is one shingle, and one without words has none."""
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    total = np.full(len(found) - width + 1, width, np.uint64)
    for k in range(width):
        total += hashes[k:len(found) - width + 1 + k] * STEPS[k]
    return np.unique(_mixed(total))


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest value of each of ``POSITIONS`` hash functions over a set."""
    low, short = np.full(POSITIONS, 0xFFFFFFFF, np.uint32), (found >> np.uint64(17)).astype(np.uint32)
    for at in range(0, len(short), 4096):  # bounded memory for very long texts
        np.minimum(low, np.multiply.outer(FACTORS, short[at:at + 4096]).min(1), out=low)
    return low


def chunk_keys(low: np.ndarray) -> np.ndarray:
    """Keys of a signature: for every chunk and every position left out, a hash of the others."""
    values = _mixed(low[:CHUNKS * WIDTH].astype(np.uint64) + (np.arange(CHUNKS * WIDTH, dtype=np.uint64) << np.uint64(32)))
    grid = values.reshape(CHUNKS, WIDTH)
    return _mixed(grid.sum(1, keepdims=True, dtype=np.uint64) - grid).ravel().view(np.int64)


def odd_sketch(found: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles in each bin."""
    return np.packbits(np.bincount((found >> np.uint64(40)).astype(np.int64) % BINS, minlength=BINS) & 1)


def most_different(sizes: np.ndarray, share: float) -> np.ndarray:
    """Bits in which the odd sketches of two sets with this sum of sizes may differ if they are similar
    enough.  That is never more than their difference in elements, nor, but for a chance under one in a
    million, five standard errors more than expected for it."""
    most = sizes * (1 - share) / (1 + share) + 1e-6  # a whole number may come out just below itself
    odd = (1 - (1 - 2 / BINS) ** most) / 2
    return np.minimum(most, BINS * odd + 5 * np.sqrt(BINS * odd * (1 - odd)))


def similar(marks: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray, share: float) -> np.ndarray:
    """Which of the pairs ``i, j`` may be similar by the sizes of the sets and their min-hashes."""
    least = share - 4.5 * np.sqrt(share * (1 - share) / POSITIONS)
    return ((np.minimum(sizes[i], sizes[j]) >= share * np.maximum(sizes[i], sizes[j]) - 1e-6)
            & ((marks[i] == marks[j]).mean(1) >= least))


def _opened(signatures: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Min-hash bytes and odd sketches from stored signatures."""
    rows = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), POSITIONS + BINS // 8)
    return rows[:, :POSITIONS], np.ascontiguousarray(rows[:, POSITIONS:]).view(np.uint64)


def _fingerprints(texts: list[str | None], words: int) -> tuple[range, list]:
    out = []
    for text in texts:
        found = shingles(text, words)
        if len(found):
            low, own = signature(found), np.bitwise_xor.reduce(_mixed(found + np.uint64(len(found)))).view(np.int64)
            out.append((len(found), int(own), low.astype(np.uint8).tobytes() + odd_sketch(found).tobytes(), chunk_keys(low)))
        else:
            out.append((0, None, None, None))
    return range(len(texts)), list(zip(*out))


def _sets(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [shingles(text, words) for text in batch["text"]]
        yield pd.DataFrame({"node": [int(np.bitwise_xor.reduce(_mixed(f + np.uint64(len(f)))).view(np.int64)) for f in found],
                            "members": [f.tobytes() for f in found]})


def _confirm(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept = []
        for one, two in zip(batch["set_a"], batch["set_b"]):
            a, b = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
            if len(a) > len(b):
                a, b = b, a
            both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            kept.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.loc[kept, ["a", "b"]]


def _likely(batches: Iterator[pd.DataFrame], share: float, best_only: bool) -> Iterator[pd.DataFrame]:
    """Pairs across components that may be similar enough; with ``best_only`` one for each component of
    the left rows, its most similar."""
    for cell in cells(batches, "key"):
        side, parts = cell["_side"].to_numpy(), cell["component"].to_numpy()
        lefts, rights = np.flatnonzero(side & LEFT), np.flatnonzero(side & RIGHT)
        if not len(lefts) or not len(rights) or (parts == parts[0]).all():
            continue
        nodes, sizes = cell["node"].to_numpy(), cell["n_shingles"].to_numpy()
        marks, odd = _opened(cell["signature"].to_list())
        apart = np.stack([np.bitwise_count(odd[rights] ^ odd[k]).sum(1, dtype=np.int32) for k in lefts])
        limit = most_different(sizes[lefts][:, None] + sizes[rights][None], share)
        x, y = np.nonzero((apart <= limit) & (parts[lefts][:, None] != parts[rights][None]))
        kept = similar(marks, sizes, lefts[x], rights[y], share)
        x, y = x[kept], y[kept]
        found = pd.DataFrame({"a": nodes[lefts[x]], "b": nodes[rights[y]]})
        if best_only and len(found):
            found = found.assign(part=parts[lefts[x]], apart=apart[x, y] / limit[x, y]).sort_values(["apart", "a", "b"]).drop_duplicates("part")
        yield found[["a", "b"]]


def _near(batches: Iterator[pd.DataFrame], share: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            n, sizes = len(batch), np.r_[batch["size_a"].to_numpy(), batch["size_b"].to_numpy()]
            marks, odd = _opened(batch["mark_a"].to_list() + batch["mark_b"].to_list())
            apart = np.bitwise_count(odd[:n] ^ odd[n:]).sum(1, dtype=np.int32)
            yield batch.loc[(apart <= most_different(sizes[:n] + sizes[n:], share))
                            & similar(marks, sizes, np.arange(n), np.arange(n, 2 * n), share), ["a", "b"]]


def _attach(pairs: DataFrame, nodes: DataFrame, **columns: str) -> DataFrame:
    """``pairs`` with columns of both ends' nodes, under the given names and ``_a`` or ``_b``.  ``pairs``
    must be materialised."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    if ends.limit(FEW_ENDS + 1).count() <= FEW_ENDS:  # only the nodes that are asked for move
        nodes = nodes.join(F.broadcast(ends.distinct()), "node", "left_semi")
    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), *[F.col(c).alias(f"{to}_{end}") for to, c in columns.items()]), end)
    return pairs


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``doc_id, text``.

    Documents link if 100 * shared shingles >= ``percent`` * all shingles of both; the component's id
    is the smallest document id that links reach.  Texts without words link with nothing.  A NULL id
    has no component and is kept.  Equal rows get equal answers.
    """
    return _grouped(docs, words, percent).select("doc_id", "n_shingles", "component_id", "kept")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """What :func:`near_duplicates` gives, with ``row``, a hash of the text, and ``group``, NULL without words."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    prints = map_texts(texts.withColumn("row", F.xxhash64("text")), partial(_fingerprints, words=words),
                       "n_shingles bigint, node bigint, signature binary, keys array<bigint>", keep=["doc_id", "row"]).checkpoint()
    nodes = prints.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("keys").alias("keys")).checkpoint()
    posts = nodes.select(F.posexplode("keys").alias("at", "key"), "node")
    shared = posts.groupBy("key").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "a")
    posts = posts.join(shared, "key").checkpoint()  # of buckets in which documents meet

    share = percent / 100

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Those of the pairs that link by their whole sets, which are made from the texts once more."""
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().checkpoint()
        ends = join_measured(nodes.select("node", "doc_id"), ends, "node").checkpoint()
        sets = (join_measured(texts, ends.select("doc_id"), "doc_id", "left_semi").where("length(text) > 0")  # few ends: no text moves
                .mapInPandas(partial(_sets, words=words), "node bigint, members binary")
                .dropDuplicates(["node"]))
        sets = join_measured(sets, ends.select("node"), "node", "left_semi").checkpoint()
        return _attach(pairs, sets, set="members").mapInPandas(partial(_confirm, percent=percent), "a bigint, b bigint").checkpoint()

    met = posts.select("a", F.col("node").alias("b")).where("a <> b").distinct().checkpoint()
    links = confirmed(_attach(met, nodes, mark="signature", size="n_shingles")
                      .mapInPandas(partial(_near, share=share), "a bigint, b bigint").checkpoint())
    labels = connected_components(links)
    turns = [True] * PASSES + [False]
    while turns:
        best_only = turns.pop(0)  # for these one key a chunk does; the last pass takes all
        placed = (join_measured(posts.where(F.col("at") % WIDTH == 0 if best_only else F.lit(True)).select("key", "node"), labels, "node", "left")
                  .withColumn("component", F.coalesce("component", "node")))
        sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
        open_keys = (sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                              F.max("n").alias("most"), F.sum("n").alias("n"))
                     .where("most < n").checkpoint())  # all but the largest component's members are compared with everyone
        rows = join_measured(placed, open_keys, "key").join(nodes.select("node", "n_shingles", "signature"), "node")
        dealt = spread(rows, "key", F.xxhash64("node"), F.col("n") - F.col("most"), F.col("n"),
                       F.col("component") != F.col("largest"), CELL)
        found = (dealt.select("key", "_i", "_j", "_side", "node", "component", "n_shingles", "signature")
                 .mapInPandas(partial(_likely, share=share, best_only=best_only), "a bigint, b bigint")
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint())
        new = confirmed(found) if not found.isEmpty() else found
        linked, met = new.count(), found.count()
        if linked:
            links = links.union(new)
            labels = connected_components(links)
        if 2 * linked < met:  # most of what is left is not similar enough
            turns = turns[-1:]

    rows = (join_measured(prints.select("doc_id", "n_shingles", "node", "row"), labels, "node", "left")
            .withColumn("group", F.coalesce("component", "node")))
    first = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return (rows.join(first, "group", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")))
            .select("row", "group", "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest id.  Of rows
    that repeat both id and text one stays."""
    checkpoint_root(docs.sparkSession)
    groups = _grouped(docs, words, percent).select("doc_id", "row", "group", "kept").checkpoint()
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    gone = groups.where("not kept").select("doc_id", "row")
    if not repeated.isEmpty():  # different texts of a group may share its smallest id
        first = groups.where("kept and group is not null").join(repeated, "doc_id", "left_semi")
        least = first.groupBy("group").agg(F.min("row").alias("least"))
        gone = gone.unionByName(first.join(least, "group").where("row > least").select("doc_id", "row"))
    gone = gone.distinct().select(F.col("doc_id").alias("of"), F.col("row").alias("gone"))
    left = docs.join(gone, (docs["doc_id"] == gone["of"]) & (F.xxhash64(docs["text"]) == gone["gone"]), "left_anti")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(*map(col, docs.columns)).unionByName(once)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents that share 85 % of their three-word shingles: doc_id, n_shingles,
    component_id, kept."""
    return near_duplicates(table(spark, root, "documents").select("doc_id", "text"), words=3, percent=85)
