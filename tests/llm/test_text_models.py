"""Language and quality models: accuracy on documents that they did not learn from."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from lakeforge.llm import language, quality

# Made-up languages: words are drawn from these syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["sch", "ung", "ter", "ber", "ein"], "cc": ["zio", "gli", "che", "tto", "ra"]}


def sentence(rng, syllables, words=40):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def test_language_of_unseen_documents(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, SYLLABLES[lang]), lang) for i, lang in enumerate(sorted(SYLLABLES) * 80)]
    models = language.train(spark.createDataFrame(rows[:180] + [(-1, None, "aa"), (-2, "kalo", None)], "doc_id long, text string, lang string"))
    odd = [(900, None, None), (901, "", None), (902, "123 !?", None), (903, "ka " * 200_000, None)]
    asked = spark.createDataFrame(rows[180:] + odd, "doc_id long, text string, score string")  # a clashing name
    found = {r.doc_id: r for r in language.identify(asked, models).collect()}
    assert len(found) == len(rows) - 180 + len(odd)
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[180:]) >= 58
    assert all(0 <= r.score <= 1 for r in found.values())
    for i in (900, 901, 902):
        assert (found[i].lang_pred, found[i].score, found[i].rejected) == ("und", 0.0, True)
    assert found[903].lang_pred == "aa"

    kept = language.keep_identified(asked, models)
    assert kept.columns == asked.columns
    left = {r.doc_id for r in kept.collect()}
    assert left == {i for i, r in found.items() if not r.rejected}
    assert len(left & {r[0] for r in rows[180:]}) >= 55


def test_quality_of_unseen_documents(spark):
    rng = random.Random(4)
    good, bad = [f"reason{i} explains" for i in range(60)], [f"click{i} buy now" for i in range(60)]
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=60)), i % 2) for i in range(400)]
    known = spark.createDataFrame(rows[:300] + [(-1, None, 1), (-2, "unlabelled", None)], "doc_id long, text string, quality int")
    model = quality.train(known.drop("quality"), known.drop("text"))
    odd = [(900, None, 0), (901, "", 0), (902, "reason1 explains " * 50_000, 1)]
    found = {r.doc_id: r.score for r in quality.score_quality(
        spark.createDataFrame(rows[300:] + odd, "doc_id long, text string, score int"), model).collect()}
    assert all(0 <= s <= 1 for s in found.values())
    assert sum((found[i] >= 0.5) == bool(q) for i, _, q in rows[300:]) >= 95
    assert found[900] == found[901]
    assert found[902] > 0.5


def test_no_documents(spark):
    rows = spark.createDataFrame([(i, t, q) for i, (t, q) in enumerate([("good words", 1), ("bad words", 0)] * 10)],
                                 "doc_id long, text string, quality int")
    assert quality.score_quality(rows.limit(0), quality.train(rows.drop("quality"), rows)).count() == 0
    models = language.train(rows.selectExpr("doc_id", "text", "cast(quality as string) as lang"))
    assert language.identify(rows.limit(0), models).count() == 0


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "some text", None), (1, "some text", None), (2, None, "aa")], "doc_id long, text string, lang string")
    for known in (rows, rows.limit(0)):
        found = language.identify(rows, language.train(known)).collect()
        assert [(r.lang_pred, r.score, r.rejected) for r in found] == [("und", 0.0, True)] * 3
        scores = quality.score_quality(rows, quality.train(known, known.selectExpr("doc_id", "cast(null as int) as quality"))).collect()
        assert [r.score for r in scores] == [0.5] * 3


def test_only_letters_name_a_language(spark):
    models = language.train(spark.createDataFrame([(i, "kalo mitu", "aa") for i in range(40)], "doc_id long, text string, lang string"))
    texts = ["²", "½ Ⅷ", "12 _ ٣", "ª", "東京"]  # numbers of other kinds, then two letters
    found = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), models).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und"] * 3 + ["aa"] * 2


def brute_entropy(model, text):
    """Cross-entropy by the recursive definition of interpolated Kneser-Ney, from a model's stored levels."""
    total = size = 0
    for word in language.WORD.findall(text.lower()):
        grams, _ = language._grams([word])
        contexts = language._contexts([word])
        for at in range(len(word) + 1):
            p = model.floor
            for (keys, share, before, backoff), gram, context in zip(model.levels, grams, contexts):
                p *= dict(zip(before.tolist(), backoff.tolist())).get(int(context[at]), 1.0)
                p += dict(zip(keys.tolist(), share.tolist())).get(int(gram[at]), 0.0)
            total, size = total - math.log(p), size + 1
    return total / size


def test_scores_equal_a_plain_sum_over_characters():
    models = language.LanguageModels({"aa": Counter(kalo=5, mitu=3, kami=1), "bb": Counter(schung=4, berein=2)})
    texts = ["kalo kami", "Berein, unseen kalo!", "schung " * 30]
    entropy, _ = models.entropies(texts)
    for row, text in zip(entropy, texts):
        assert np.allclose(row, [brute_entropy(m, text) for m in models.models], atol=1e-5)
