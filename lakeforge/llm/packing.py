"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised where they are read and cut only if they are longer than a sequence.  Pieces
then stream through bounded-space best-fit packers: each keeps a fixed number of open sequences,
finds the tightest one that fits in a bit set keyed by free space, and closes the fullest when it
needs a new one.  A packer sees a hashed share of the pieces, so their number grows with the data
while what stays half-filled is a fixed, small amount for each.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.llm.texts import map_texts
from lakeforge.llm.token_ids import ID, token_ids
from lakeforge.session import checkpoint_root

END_ID = 0  # closes each document
PIECES_PER_PACKER = 60_000
BATCH = 3_000  # pieces that arrive longest first; they would fill fewer sequences than can be open


def tokenize(docs: DataFrame, tokenizer: str, length: int = 2048, keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    A document is its ids and a closing 0.  NULL and empty texts are that 0 alone.  Only documents
    longer than ``length`` are cut, into full pieces and a rest.  Repeated rows give pieces each.
    """
    def cut(texts: list[str | None]) -> tuple[list, list]:
        encoder, of, out = token_ids(tokenizer), [], []
        for i, text in enumerate(texts):
            ids = np.append(encoder.encode(text or ""), ID.type(END_ID))
            for start in range(0, len(ids), length):
                part = ids[start:start + length]
                of.append(i)
                out.append((start // length, start, len(part), zlib.crc32(part.tobytes()), *([part.astype("i4")] if keep_ids else [])))
        return of, list(zip(*out))

    return map_texts(docs, cut, "piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids)


class BestFit:
    """Online best-fit packing with at most ``most_open`` open bins."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free = 0  # bit f is set if an open bin has f places free
        self.bins: dict[int, list[int]] = defaultdict(list)  # open bins by free places
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        found = self.bins[space].pop()
        if not self.bins[space]:
            self.free &= ~(1 << space)
        self.open -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """Bin and offset of the next item."""
        fitting = self.free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = self._take(space)
        else:
            if self.open >= self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            space, chosen = self.capacity, self.made
            self.made += 1
        left = space - size
        if left:
            self.bins[left].append(chosen)
            self.free |= 1 << left
            self.open += 1
        return chosen, self.capacity - space


def pack(pieces: DataFrame, length: int = 2048, most_open: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset.  ``pieces`` must be materialised, since it is counted.

    Repeated pieces are placed each.  The pieces of one hashed share come in hashed batches, the longest of each batch first, so a rerun
    gives the same sequences.  A sequence's pieces lie in it one after another without gaps.
    """
    total = pieces.count()
    packers = -(-total // PIECES_PER_PACKER) or 1
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = BestFit(length, most_open), TaskContext.get().partitionId() << 33
        for batch in batches:
            spots = [packer.place(size) for size in batch["length"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array([first + s for s, _ in spots], pa.int64()),
                                              pa.array([o for _, o in spots], pa.int64())], names=[*columns, "sequence_id", "offset"])

    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    shares = pieces.withColumn("_order", order).repartition(packers, "_order").sortWithinPartitions(
        F.pmod(F.xxhash64("_order"), F.lit(-(-total // (packers * BATCH)) or 1)), F.desc("length"), "_order", "doc_id", "piece")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return shares.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenise and pack ``doc_id, text`` rows; see :func:`tokenize` and :func:`pack`.  ``tokenizer`` is
    a file that every executor can open, by default the 49k word vocabulary in ``$TOKENIZER_DIR``."""
    checkpoint_root(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenize(docs, path, length, keep_ids).checkpoint(), length)


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves, from pieces packed with their ids: sequence_id, ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most one sequence's tokens
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece: doc_id, piece, start,
    length, ids_crc32, sequence_id, offset."""
    return pack_documents(table(spark, root, "documents").select("doc_id", "text"))
