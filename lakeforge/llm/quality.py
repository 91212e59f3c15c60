"""Text quality by compression.

Two zstandard dictionaries are built from a bounded sample of good and of bad labelled text.  A text
is cut into blocks, all of which are compressed with either dictionary; text like the good sample gets
smaller with the good one.  The difference of the sizes per byte, put through a logistic curve fitted
on labelled documents outside the dictionaries, is the score.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.llm.language import fit_logistic, held_out, sample_by_hash
from lakeforge.llm.texts import map_texts
from lakeforge.operators.joins import join_measured

BLOCK = 1024  # bytes compressed at a time: short, so that the dictionary and not the text itself decides
DICTIONARY = 64 * 1024
LEVEL = 3


class CompressionClassifier:
    """Scores texts by how much better the good dictionary compresses them than the bad one."""

    def __init__(self, good: list[bytes], bad: list[bytes]):
        self.dictionaries = [self._build(good), self._build(bad)]
        self.slope, self.shift = 0.0, 0.0
        self.compressors = None

    @staticmethod
    def _build(samples: list[bytes]) -> bytes:
        if not samples:
            return b""
        try:
            return zstandard.train_dictionary(DICTIONARY, samples, level=LEVEL).as_bytes()
        except zstandard.ZstdError:  # too few samples to train on: their text itself serves
            return b"".join(samples)[-DICTIONARY:]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"compressors": None}  # built anew in each worker

    def _open(self) -> list:
        if self.compressors is None:
            self.compressors = []
            for data in self.dictionaries:
                dictionary = zstandard.ZstdCompressionDict(data) if data else None  # none: no text of that class
                if dictionary:
                    dictionary.precompute_compress(level=LEVEL)
                self.compressors.append(zstandard.ZstdCompressor(
                    dict_data=dictionary, level=LEVEL, write_content_size=False, write_dict_id=False))
        return self.compressors

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """(size with the bad dictionary - size with the good one) / bytes of each whole text; 0 if empty."""
        good, bad = self._open()
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            if text:
                data = text.encode("utf-8", "replace")
                out[i] = sum(len(bad.compress(data[a:a + BLOCK])) - len(good.compress(data[a:a + BLOCK]))
                             for a in range(0, len(data), BLOCK)) / len(data)
        return out

    def calibrate(self, texts: list[str], good: list[bool]) -> None:
        self.slope, self.shift = fit_logistic(self.differences(texts), np.array(good, float)) if texts else (0.0, 0.0)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.shift, -50, 50)))


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000, pieces: int = 4) -> CompressionClassifier:
    """Classifier from ``doc_id, text`` and ``doc_id, quality`` (1 good, 0 bad): about ``sample`` documents a
    class, of which three quarters give up to ``pieces`` evenly spaced blocks each to the dictionaries and the
    rest calibrate.  Labels are sampled first, so only the texts of the sample are moved.  Rows without text
    or label teach nothing; without any, all texts score alike."""
    picked = sample_by_hash(labels.where("quality in (0, 1)").select("doc_id", "quality"), F.col("doc_id"), "quality", sample).checkpoint()
    chosen = join_measured(docs.where("length(text) > 0").select("doc_id", "text"), picked, "doc_id").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(4))).checkpoint()

    def cut(texts: list[str]) -> tuple[list, list]:
        of, starts, blocks = [], [], []
        for i, text in enumerate(texts):
            data = text.encode("utf-8", "replace")
            for start in range(0, len(data), max(BLOCK, -(-len(data) // pieces))):
                of.append(i)
                starts.append(start)
                blocks.append(data[start:start + BLOCK])
        return of, [starts, blocks]

    blocks = map_texts(chosen.where("part > 0"), cut, "start bigint, block binary", keep=["doc_id", "quality"]).toPandas()
    blocks = blocks.sort_values(["doc_id", "start", "block"])
    model = CompressionClassifier(*[[bytes(b) for b in blocks["block"][blocks["quality"] == q]] for q in (1, 0)])
    checks = chosen.where("part = 0").select("text", "quality").toPandas()
    model.calibrate(checks["text"].tolist(), (checks["quality"] == 1).tolist())
    return model


def score_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of each row, by its whole text.  NULL and empty
    texts get the score of a text that both dictionaries compress alike.  Equal rows get equal scores."""
    return map_texts(docs, lambda texts: (range(len(texts)), [model.score(texts)]), "score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out quarter:
    doc_id, held_out, score, predicted (1 from a score of 0.7)."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = (table(spark, root, "labels").where("quality is not null").where(~held_out("doc_id", 4, 2)).groupBy("doc_id")
              .agg(F.round(F.avg("quality")).cast("int").alias("quality")))
    return score_quality(docs, train(docs, labels)).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                                                           (F.col("score") >= 0.7).cast("int").alias("predicted"))
