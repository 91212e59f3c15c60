"""Fill-in-the-middle: move a span of each document behind its surroundings, so that a model learns to
complete text between two given parts.

A text is cut at two random units (a word of Latin letters, or any other single character).  The text is
divided into fixed blocks, whose units and code points are counted in a Fenwick tree.  A descent by
doubling steps finds the block that holds a cut, and only that block is read to place it exactly.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.llm.texts import map_texts

BLOCK = 4096  # code points
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)


def unit_starts(block: str, before: str) -> np.ndarray:
    """Where units begin in ``block``, which follows the character ``before`` (or nothing)."""
    codes = np.frombuffer((before + block).encode("utf-32-le", "surrogatepass"), "<u4") | 32  # lower case
    letter = (codes >= 97) & (codes <= 122)
    if not before:
        letter = np.r_[False, letter]
    return np.flatnonzero(~letter[1:] | ~letter[:-1])


class UnitTree:
    """Fenwick tree with the units that begin in each block of a text, and its code points."""

    def __init__(self, text: str):
        self.text = text
        blocks = -(-len(text) // BLOCK)
        self.tree = np.zeros((blocks + 1, 2), np.int64)
        for k in range(blocks):
            self.tree[k + 1] = len(self._starts(k)), min(BLOCK, len(text) - k * BLOCK)
        self.units = int(self.tree[:, 0].sum())
        for k in range(1, blocks + 1):
            up = k + (k & -k)
            if up <= blocks:
                self.tree[up] += self.tree[k]

    def _starts(self, block: int) -> np.ndarray:
        at = block * BLOCK
        return unit_starts(self.text[at:at + BLOCK], self.text[at - 1:at] if at else "")

    def end_of(self, units: int) -> int:
        """Code points that the first ``units`` units take."""
        if units >= self.units:
            return len(self.text)
        block, left, passed = 0, units, 0  # the next unit begins where these end
        step = 1 << len(self.tree).bit_length()
        while step:
            to = block + step
            if to < len(self.tree) and self.tree[to, 0] <= left:
                block, left, passed = to, left - int(self.tree[to, 0]), passed + int(self.tree[to, 1])
            step >>= 1
        return passed + int(self._starts(block)[left])


def rearranged(text: str | None, key: object, seed: int, plain: int, spm: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, code points before the middle and in it, and the new text."""
    text = text or ""
    tree = UnitTree(text)
    digest = sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    one, two, chance, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or chance % 100 >= 100 - plain or any(m in text for m in MARKS):
        return tree.units, "plain", None, None, text
    cuts = sorted((one % (tree.units + 1), two % (tree.units + 1)))
    a, b = map(tree.end_of, cuts)
    front, middle, back = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    form = "spm" if order % 100 < spm else "psm"
    return tree.units, form, a, b - a, back + front + middle if form == "spm" else front + back + middle


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and the new ``text`` of each row of ``doc_id, text``.

    ``plain`` percent of the documents stay as they are, and so do empty ones and those that hold one of
    the marks.  ``spm`` percent of the others put the suffix first.  Cuts follow from ``seed`` and the id, so
    reruns and repeated rows agree.  A NULL text counts as empty, and a NULL id as an id without digits.
    """
    keyed = docs.select("doc_id", F.struct("doc_id", "text").alias("row"))

    def answer(rows: list[dict]) -> tuple[range, list]:
        return range(len(rows)), list(zip(*[rearranged(r["text"], r["doc_id"], seed, plain, spm) for r in rows]))

    return map_texts(keyed, answer, "n bigint, form string, prefix_chars bigint, middle_chars bigint, text string", text="row")


def restored(text: Column, form: Column) -> Column:
    """The original text, from the new one and its form."""
    def between(start: str, end: str) -> Column:  # marks occur once each
        return F.substring_index(F.substring_index(text, start, -1), end, 1)

    middle = F.substring_index(text, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(text))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document prepared for filling in the middle: doc_id, n, form, prefix_chars, middle_chars, and
    the SHA-256 of the new text and of the text restored from it."""
    made = fill_in_middle(table(spark, root, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
