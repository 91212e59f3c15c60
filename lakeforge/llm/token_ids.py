"""Token ids of texts, by the vocabulary file of a public tokenizer.

The common byte-pair vocabularies run through tiktoken, which gives the ids of whole texts several
times faster than the file's own library.  Anything that the two might read differently (special
tokens, control characters, other kinds of vocabulary) goes through the file's own library.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken

ID = np.dtype("<u4")
# Of byte-level vocabularies.  In a run of white space before a word the last character goes with the word;
# runs are cut there first, since looking ahead at every match takes longer.
RUNS = re.compile(r"(\s+)(?=\s\S)")
BYTE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"  # of those with word ends
WORD_STEPS = ["NFC", "Replace", "Lowercase"]
WORD_END = "\0"  # stands for the word-end mark
# Control characters, on which libraries disagree about white space, and the capital sigma, whose
# lower case depends on its place in some of them.
UNUSUAL = re.compile("[\0-\x08\x0b-\x1f\x7f-\x9fΣ]")


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves,
    the others for the characters from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenIds:
    """Token ids of texts as little-endian 32-bit integers, without special tokens added."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        self.special = [t["content"] for t in told["added_tokens"]]
        self.words = None  # splits texts for vocabularies with word ends
        self.fast = self._fast(told)

    def _fast(self, told: dict) -> tiktoken.Encoding | None:
        model, before, steps = told["model"], told.get("pre_tokenizer") or {}, (told.get("normalizer") or {}).get("normalizers", [])
        if model["type"] != "BPE" or model.get("unk_token"):
            return None
        if not told.get("normalizer") and before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]:
            end, pattern = "", BYTE_SPLIT
        elif (model["end_of_word_suffix"] and [s["type"] for s in steps] == WORD_STEPS
              and before["pretokenizers"][0].get("pattern") == {"Regex": WORD_SPLIT}):
            end, pattern, self.words = model["end_of_word_suffix"], f"[^{WORD_END}]*{WORD_END}", regex.compile(WORD_SPLIT)
        else:
            return None
        byte_of, ranks = _byte_of(), {}
        for token, rank in model["vocab"].items():
            if token not in self.special:
                ended = bool(end) and token.endswith(end)
                ranks[bytes(byte_of[c] for c in (token[:-len(end)] if ended else token)) + WORD_END.encode() * ended] = rank
        return tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self.fast is None or UNUSUAL.search(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID)
        if self.words:
            found = self.words.findall(unicodedata.normalize("NFC", text).lower())
            return np.array(self.fast.encode_ordinary(WORD_END.join([*found, ""])), ID)
        return np.concatenate([np.array(self.fast.encode_ordinary(part), ID) for part in RUNS.split(text)])


@lru_cache(maxsize=4)
def token_ids(path: str) -> TokenIds:
    """The vocabulary of a file, opened once by each worker."""
    return TokenIds(path)
