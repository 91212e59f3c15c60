"""Packing with related documents: whole round trips, and neighbours that share subjects."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lakeforge.llm.related_packing import pack_related

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(rows, docs, length):
    """Every document comes back from its pieces, and sequences have neither gaps nor overlaps."""
    own = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
    assert set(by_doc) == {k for k, _ in docs}
    for key, text in dict(docs).items():
        wanted, times = own.encode(text or "", add_special_tokens=False).ids + [0], sum(k == key for k, _ in docs)
        parts = sorted((r.start, r.ids) for r in by_doc[key])
        assert sum((p[1] for p in parts[::times]), []) == wanted if times == 1 else sum(len(p[1]) for p in parts) == times * len(wanted)
        assert {r.doc_tokens for r in by_doc[key]} == {len(wanted)}
    for pieces in by_sequence.values():
        ends = 0
        for offset, size in sorted(pieces):
            assert offset == ends
            ends += size
        assert ends <= length
    return by_sequence


def test_documents_come_back_from_related_sequences(spark):
    chance = random.Random(5)
    topics = [[f"{t}{w}" for w in ("alpha", "bravo", "delta", "tango", "sierra")] for t in ("north", "south", "east", "west")]
    docs = [(i, " ".join(chance.choice(topics[i % 4]) for _ in range(25))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "long " * 5000), (1003, "<|endoftext|> é 東京"), ((1 << 60) + 1, "big id"), (None, "no id")]
    docs += [(2000 + i, "copy of one text") for i in range(300)] + [(7, docs[7][1])]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, ids string")
    rows = pack_related(table, length=256, keep_ids=True).collect()
    sequences = check(rows, docs, 256)
    tokens = sum(r.length for r in rows)
    assert len(sequences) <= tokens / 256 + 1
    together = defaultdict(set)
    for r in rows:
        if r.doc_id is not None and r.doc_id < 400:
            together[r.sequence_id].add(r.doc_id % 4)
    assert np.mean([len(t) for t in together.values()]) < 1.5  # at random nearly all would hold several subjects
    assert pack_related(table.limit(0)).count() == 0
