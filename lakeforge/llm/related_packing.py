"""Pack documents into training sequences next to documents about the same things.

A BM25 index over token ids is split into shards.  Each document is dealt by its most telling token, so
that documents with common subjects share a shard, and frequent tokens spread over several shards of even
size.  In a shard a sequence starts with a seed document; its unused neighbours in the index follow until
the sequence is full.  What is left of a document that is cut there seeds the next one, so that only the last
sequence of a shard has room to spare.

Documents are tokenised once.  Their ids travel in two bytes each where they fit, and how many documents
hold each token is counted on the way, over the whole table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.llm.texts import map_texts
from lakeforge.llm.token_ids import ID, token_ids
from lakeforge.session import checkpoint_root

END_ID = 0  # closes each document
SHORT = np.dtype("<u2")  # of ids that fit
SHARD = 1 << 21  # tokens
ASKED = 24  # most telling tokens of a seed that search for its neighbours
K1, B = 1.2, 0.75  # of BM25


def _terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids of a document and how often each occurs."""
    return np.unique(ids, return_counts=True)


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, tokens, ids, subject and held of each document.

    The subject is the token that tells most about the document.  Byte-pair vocabularies number tokens
    by falling frequency, so the id itself says how rare a token is.  ``held`` says of some documents
    together which tokens they hold and how many of them hold each; it is on one row, NULL on the others.
    """
    def answer(texts: list[str | None]) -> tuple[range, list]:
        encoder, rows, terms = token_ids(tokenizer), [], []
        for text in texts:
            ids = np.append(encoder.encode(text or ""), ID.type(END_ID))
            found, times = _terms(ids)
            terms.append(found)
            subject = found[np.argmax(times / (times + K1) * np.log1p(found))]
            rows.append((len(ids), (ids.astype(SHORT) if found[-1] <= np.iinfo(SHORT).max else ids).tobytes(), int(subject)))
        held = np.stack(_terms(np.concatenate(terms))).astype(ID).tobytes()
        return range(len(rows)), [*zip(*rows), [held, *[None] * (len(rows) - 1)]]

    return map_texts(docs, answer, "tokens bigint, ids binary, subject int, held binary")


def document_counts(tokens: DataFrame) -> np.ndarray:
    """How many documents hold each token id; at most as long as the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for held in batch["held"]:
                found, times = np.frombuffer(held.as_py(), ID).reshape(2, -1)
                if found[-1] >= len(total):
                    total = np.concatenate([total, np.zeros(found[-1] + 1 - len(total), np.int64)])
                total[found] += times
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["id", "n"])

    rows = tokens.where("held is not null").select("held").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    out[rows["id"]] = rows["n"]
    return out


def _ids(stored: bytes, tokens: int) -> np.ndarray:
    return np.frombuffer(stored, SHORT if len(stored) == tokens * SHORT.itemsize else ID)


class Index:
    """BM25 weights of one shard's documents, by token."""

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray, mean: float):
        terms = [_terms(d) for d in docs]
        sizes = np.array([len(t) for t, _ in terms])
        token, times = np.concatenate([t for t, _ in terms]), np.concatenate([n for _, n in terms])
        length = np.repeat(np.array([len(d) for d in docs]), sizes)
        weight = rarity[token] * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean))
        order = np.argsort(token, kind="stable")
        self.docs, self.weights = np.repeat(np.arange(len(docs)), sizes)[order], weight[order]
        self.ends = np.searchsorted(token[order], np.arange(len(rarity) + 1))
        first = np.r_[0, np.cumsum(sizes)]
        self.asks = [token[a:b][np.argsort(-weight[a:b], kind="stable")[:ASKED]] for a, b in zip(first[:-1], first[1:])]
        self.free = np.ones(len(docs))

    def use(self, doc: int) -> None:
        self.free[doc] = 0

    def neighbours(self, seed: int) -> np.ndarray:
        """Scores of the unused documents for the seed's most telling tokens."""
        files = [slice(self.ends[t], self.ends[t + 1]) for t in self.asks[seed]]
        return np.bincount(np.concatenate([self.docs[f] for f in files]), np.concatenate([self.weights[f] for f in files]),
                           len(self.free)) * self.free


def fill(docs: list[np.ndarray], index: Index, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of all documents: document, start, length, sequence and offset."""
    sequence = offset = following = 0
    seed, scores = None, None
    for _ in docs:
        best = int(scores.argmax()) if scores is not None else 0
        if scores is None or not scores[best]:  # nothing related is left: the next unused one
            while not index.free[following]:
                following += 1
            best = following
        index.use(best)
        if scores is not None:
            scores[best] = 0
        if offset == 0:
            seed = best
        at, size = 0, len(docs[best])
        while at < size:
            part = min(size - at, length - offset)
            yield best, at, part, sequence, offset
            at, offset = at + part, offset + part
            if offset == length:
                sequence, offset, seed = sequence + 1, 0, best  # the rest of this one, if any, comes first
                scores = None
        if offset and scores is None:
            scores = index.neighbours(seed)


def pack_related(docs: DataFrame, tokenizer: str | None = None, length: int = 1024, keep_ids: bool = False) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if asked for, ids of each piece
    of the rows of ``doc_id, text``.

    A document is its ids and a closing 0; NULL and empty texts are that 0 alone.  Documents are cut where
    a sequence of ``length`` tokens is full, and each id is in one piece.  Repeated rows are packed each.
    ``tokenizer`` is a file that every executor can open, by default the 50k byte vocabulary in
    ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = tokenized(docs, path).checkpoint()
    subjects = tokens.groupBy("subject").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n")).orderBy("subject").collect()  # within the vocabulary
    total, count = sum(r.tokens for r in subjects), sum(r.n for r in subjects)
    held = document_counts(tokens)
    rarity = np.log1p((count - held + 0.5) / (held + 0.5))
    before, passed = [], 0
    for r in subjects:
        before.append((r.subject, passed / SHARD, r.tokens / SHARD))
        passed += r.tokens
    places = spark.createDataFrame(before, "subject int, first double, width double")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "ids"), 11) / F.lit(float(1 << 53))
    dealt = tokens.join(F.broadcast(places), "subject").withColumn("shard", F.floor(F.col("first") + F.col("width") * chance))

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("order", "ascending"), ("doc_id", "ascending")])
        own = [_ids(i.as_py(), n.as_py()) for i, n in zip(rows["ids"], rows["tokens"])]
        pieces = list(fill(own, Index(own, rarity, total / count), length))
        of, start, size, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces))
        parts = [own[d][a:a + n].astype(ID) for d, a, n, _, _ in pieces]
        made = {"doc_id": rows["doc_id"].take(pa.array(of)), "start": start, "length": size,
                "ids_crc32": pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64()),
                "doc_tokens": rows["tokens"].take(pa.array(of)), "sequence_id": (rows["shard"][0].as_py() << 32) + sequence, "offset": offset}
        return pa.table(made | ({"ids": pa.array([p.astype("i4") for p in parts], pa.list_(pa.int32()))} if keep_ids else {}))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (dealt.select("shard", "doc_id", "tokens", "ids", F.xxhash64("doc_id", "ids").alias("order")).groupBy("shard").applyInArrow(
        pack_shard, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
        + ", ids array<int>" * keep_ids))


def related_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens with related ones: doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset."""
    return pack_related(table(spark, root, "documents").select("doc_id", "text"))
