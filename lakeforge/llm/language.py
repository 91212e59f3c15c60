"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model of the letters within words, trained on a bounded
sample of labelled documents.  Its probabilities lie in arrays sorted by n-gram hash.  A text goes to
the language with the lowest cross-entropy per character; a logistic curve fitted on sample documents
kept out of the training turns the lead over the second language into a probability, and texts that
no model explains are marked as rejected.

Words are scored once and remembered, so the work follows the vocabulary rather than the text.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.llm.texts import map_texts
from lakeforge.operators.joins import join_measured
from lakeforge.session import checkpoint_root

WORD = regex.compile(r"\p{L}+")
ORDER = 4
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
START, END = 2, 3  # code points that no word holds
REMEMBERED = 300_000  # words a worker keeps before it starts afresh
UNKNOWN = "und"


def _grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the 1- to ``ORDER``-grams that end at each character (and at each word's end), by
    order, and the index of each character's word."""
    pad = chr(START) * (ORDER - 1)
    text = pad + (chr(END) + pad).join(words) + chr(END)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    kept = np.flatnonzero(codes != START)
    hashes, value, factor = [], np.zeros(len(kept), np.uint64), 1
    for back in range(ORDER):
        value = value + (codes[kept - back] + np.uint64(1)) * np.uint64(factor)
        factor = factor * MULTIPLIER % (1 << 64)
        hashes.append(value)
    ends = codes[kept] == END
    return hashes, np.cumsum(ends) - ends


def _contexts(words: list[str]) -> list[np.ndarray]:
    """For each order, hashes of the characters before the last one, hashed as :func:`_grams` does."""
    hashes, _ = _grams(words)
    step = pow(MULTIPLIER, -1, 1 << 64)
    return [(h - hashes[0]) * np.uint64(step) for h in hashes]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Interpolated Kneser-Ney model of one language: per order the grams' discounted shares and the
    contexts' back-off weights, each sorted by hash."""

    def __init__(self, counts: Counter):
        words = sorted(counts)
        grams, word_of = _grams(words)
        contexts = _contexts(words)
        weight = np.array([counts[w] for w in words], np.float64)[word_of]
        self.floor = 1.0 / (len(np.unique(grams[0])) + 1)
        self.levels = []
        for k in range(ORDER):
            if k < ORDER - 1:  # lower orders count the different characters in front, not occurrences
                longer, first = np.unique(grams[k + 1], return_index=True)
                seen, ahead, number = grams[k][first], contexts[k][first], np.ones(len(longer))
            else:
                seen, ahead, number = grams[k], contexts[k], weight
            keys, first, inverse = np.unique(seen, return_index=True, return_inverse=True)
            count = np.bincount(inverse, number)
            before, group = np.unique(ahead[first], return_inverse=True)
            total, kinds = np.bincount(group, count), np.bincount(group)
            ones, twos = (count == 1).sum(), (count == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            self.levels.append((keys, (count - discount) / total[group], before, discount * kinds / total))

    def probability(self, grams: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        p = np.full(len(grams[0]), self.floor)
        for (keys, share, before, backoff), gram, context in zip(self.levels, grams, contexts):
            at, known = _find(before, context)
            p = np.where(known, backoff[at] if len(before) else 1.0, 1.0) * p
            at, known = _find(keys, gram)
            p = p + np.where(known, share[at] if len(keys) else 0.0, 0.0)
        return p


class LanguageModels:
    """The models of all languages, with the natural logarithms of the probabilities of every gram that
    any language knows in one matrix beside one sorted array of hashes."""

    def __init__(self, counts: dict[str, Counter]):
        self.languages = sorted(counts)
        self.models = [KneserNey(counts[name]) for name in self.languages]
        self.memory: dict[str, int] = {}
        self.slope, self.shift, self.usual, self.spread = 1.0, 0.0, np.inf, 0.0
        if not counts:
            return
        vocabulary = sorted(set().union(*counts.values()))
        grams, contexts = _grams(vocabulary)[0], _contexts(vocabulary)
        self.known, first = np.unique(grams[-1], return_index=True)
        self.logs = self._logs([g[first] for g in grams], [c[first] for c in contexts])

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memory": {}, "scores": None}

    def _logs(self, grams: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.log(m.probability(grams, contexts)) for m in self.models], 1).astype(np.float32)

    def _score_words(self, words: list[str]) -> np.ndarray:
        """Per word: the negative log-likelihood by language, then the number of characters."""
        grams, word_of = _grams(words)
        at, known = _find(self.known, grams[-1])
        logs = self.logs[at]
        if not known.all():
            contexts, new = _contexts(words), ~known
            logs[new] = self._logs([g[new] for g in grams], [c[new] for c in contexts])
        first = np.flatnonzero(np.r_[True, word_of[1:] != word_of[:-1]])
        sums = np.add.reduceat(-logs.astype(np.float64), first, axis=0)
        return np.c_[sums, np.diff(np.r_[first, len(word_of)])]

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character by language, and the number of characters, of each whole text."""
        split = [WORD.findall(t.lower()) if t else [] for t in texts]
        if len(self.memory) > REMEMBERED:
            self.memory = {}
        new = [w for w in set().union(*split) if w not in self.memory]
        if not self.memory:
            self.scores = np.zeros((0, len(self.languages) + 1))
        if new:
            base = len(self.memory)
            self.memory.update(zip(new, range(base, base + len(new))))
            self.scores = np.concatenate([self.scores, self._score_words(new)])
        out = np.zeros((len(texts), len(self.languages) + 1))
        for i, words in enumerate(split):
            if words:
                out[i] = self.scores[np.fromiter(map(self.memory.__getitem__, words), np.int64, len(words))].sum(0)
        size = out[:, -1]
        return out[:, :-1] / np.maximum(size, 1)[:, None], size

    @staticmethod
    def _lead(entropy: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Lead of the best language over the second, in standard errors up to a constant."""
        if entropy.shape[1] < 2:
            return np.full(len(entropy), 10.0)
        best = np.partition(entropy, 1, axis=1)
        return (best[:, 1] - best[:, 0]) * np.sqrt(size)

    def calibrate(self, texts: list[str], languages: list[str]) -> None:
        """Fit the probability of a right answer by the lead, and how surprising a text of a known
        language may be, on labelled texts that the models have not seen."""
        if not texts or not self.languages:
            return
        entropy, size = self.entropies(texts)
        kept = size > 0
        if not kept.any():
            return
        entropy, size = entropy[kept], size[kept]
        best = entropy.argmin(1)
        right = np.array([self.languages[b] == y for b, y in zip(best, np.array(languages, object)[kept])], float)
        self.slope, self.shift = fit_logistic(self._lead(entropy, size), right)
        lowest = entropy.min(1)
        self.usual = float(np.median(lowest))
        self.spread = float(np.sqrt(np.mean((lowest - self.usual) ** 2 * np.minimum(size, 400))))

    def predict(self, texts: list[str | None], least_score: float, errors: float) -> pd.DataFrame:
        if not self.languages:  # nothing was learnt
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "rejected": True})
        entropy, size = self.entropies(texts)
        named = size > 0
        score = 1 / (1 + np.exp(-np.clip(self.slope * self._lead(entropy, size) + self.shift, -50, 50)))
        limit = self.usual + 0.5 + errors * self.spread / np.sqrt(np.clip(size, 1, 400))
        return pd.DataFrame({"lang_pred": np.where(named, np.array(self.languages, object)[entropy.argmin(1)], UNKNOWN),
                             "score": np.where(named, score, 0.0),
                             "rejected": ~named | (score < least_score) | (entropy.min(1) > limit)})


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 60) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic regression on one value, by Newton steps.
    One made-up row of either class in the middle keeps both finite on separable data."""
    x, y = np.r_[x, np.mean(x), np.mean(x)], np.r_[y, 0.0, 1.0]
    scale = float(np.std(x)) or 1.0
    design, beta = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - penalty * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0] / scale), float(beta[1])


def sample_by_hash(rows: DataFrame, key: Column, group: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``group``, chosen by a hash of ``key``; all if fewer."""
    checkpoint_root(rows.sparkSession)
    counts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) / F.lit(float(1 << 53))
    return join_measured(rows, counts, group).where(chance < F.lit(float(size)) / F.col("_n")).drop("_n")


def train(labelled: DataFrame, sample: int = 500) -> LanguageModels:
    """Models from ``doc_id, text, lang`` rows: about ``sample`` documents a language train them and
    a quarter as many calibrate them.  Rows without text or language teach nothing."""
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    chosen = sample_by_hash(rows, F.col("doc_id"), "lang", sample + sample // 4).withColumn(
        "part", F.when(F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0, "check").otherwise("train")).checkpoint()
    spoken = (chosen.where("part = 'train'")
              .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
              .groupBy("lang", "word").count().toPandas())  # the vocabulary of a bounded sample
    counts = {lang: Counter(dict(zip(part["word"], part["count"]))) for lang, part in spoken.groupby("lang")}
    models = LanguageModels(counts)
    checks = chosen.where("part = 'check'").select("text", "lang").toPandas()
    models.calibrate(checks["text"].tolist(), checks["lang"].tolist())
    return models


def identify(docs: DataFrame, models: LanguageModels, least_score: float = 0.5, errors: float = 8.0) -> DataFrame:
    """doc_id, lang_pred, score and rejected for each row, by its whole text.

    Texts that are NULL or hold no letter get ``und``, score 0 and are rejected.  Texts with a score
    under ``least_score``, or ``errors`` standard errors more surprising than usual, keep their
    nearest language and are rejected, and so is every text if nothing was learnt.  Equal rows get equal
    answers.
    """
    def score(texts: list[str | None]) -> tuple[range, list]:
        found = models.predict(texts, least_score, errors)
        return range(len(texts)), [found["lang_pred"], found["score"], found["rejected"]]

    return map_texts(docs, score, "lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, models: LanguageModels, least_score: float = 0.5, errors: float = 8.0) -> DataFrame:
    """``docs`` without the rows that :func:`identify` rejects; those that stay keep all their columns."""
    def keep(texts: list[str | None]) -> tuple[np.ndarray, list]:
        return np.flatnonzero(~models.predict(texts, least_score, errors)["rejected"].to_numpy(bool)), []

    return map_texts(docs, keep, keep=docs.columns)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the test fold, by the CRC-32 of its key written as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt outside the held-out fifth:
    doc_id, held_out, lang_pred, score, rejected."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    models = train(docs.where(~held_out("doc_id", 5, 0)))
    return identify(docs, models).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score", "rejected")
