"""Fill-in-the-middle against a direct reading of the rule, on small and odd texts."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from lakeforge.llm.fill_middle import BLOCK, UnitTree, fill_in_middle, rearranged_documents, restored

TEXTS = [None, "", "a", "one two  three", "ação é 東京 😀!", "has <M> mark", "x" * 50, "\n\t ", "word " * 3000 + "é" * 9000]


def expected(key, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha256(f"1:{key}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    front, middle, back = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(front), len(middle), f"<S>{back}<P>{front}<M>{middle}"
    return len(units), "psm", len(front), len(middle), f"<P>{front}<S>{back}<M>{middle}"


def test_cuts_equal_a_direct_reading_and_texts_come_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "extra") for i in range(300)] + [((1 << 60) + 1, "a b c", "x"), (None, "a b c", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, N string")
    made = fill_in_middle(docs).withColumn("back", restored(F.col("text"), F.col("form"))).collect()
    wanted = sorted((str(k), *map(str, expected("" if k is None else k, t)), t or "") for k, t, _ in rows)
    assert sorted((str(r.doc_id), *map(str, (r.n, r.form, r.prefix_chars, r.middle_chars, r.text)), r.back) for r in made) == wanted
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_every_cut_of_a_text_over_several_blocks():
    chance = random.Random(4)
    text = "".join(chance.choice(["ab", "c" * 700, " ", "é", "1"]) for _ in range(400))
    tree, ends, at = UnitTree(text), [0], 0
    for unit in re.findall("[A-Za-z]+|[^A-Za-z]", text):
        at += len(unit)
        ends.append(at)
    assert len(text) > 3 * BLOCK and [tree.end_of(k) for k in range(tree.units + 1)] == ends


def test_digests_of_all_documents(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    rows = rearranged_documents(spark, sf0001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, form, before, inside, text = expected(r.doc_id, docs[r.doc_id])
        assert r[1:] == (n, form, before, inside, sha256(text.encode()).hexdigest(), sha256((docs[r.doc_id] or "").encode()).hexdigest())
