"""Token ids against the vocabulary files' own library, on odd strings and whole documents."""

from __future__ import annotations

import os
import random

import pytest

from lakeforge.llm.token_ids import TokenIds

ALPHABET = "aAbeEéÉ thing  \n\t.,'’s't ll²½Ⅷ٣3 7_-– 　İßſǅ漢字かÅÅé🙂‍<|>/w ΩΣσа\x00\x1c\x85"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name, sf0001):
    import pyarrow.parquet as pq
    own, chance = TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], name)), random.Random(2)
    texts = ["".join(chance.choices(ALPHABET, k=chance.randint(0, 25))) for _ in range(5000)]
    texts += ["", "<|endoftext|> and <|startoftext|>", "ab" * 20_000]
    texts += [t or "" for t in pq.read_table(f"{sf0001}/documents.parquet", columns=["text"])["text"].to_pylist()]
    assert own.fast
    for text in texts:
        assert own.encode(text).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids, text[:80]
