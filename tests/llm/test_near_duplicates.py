"""Near-duplicate texts and vectors against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakeforge.llm.components import connected_components
from lakeforge.llm.embedding_duplicates import near_vectors
from lakeforge.llm.near_duplicates import drop_near_duplicates, near_duplicates


def components(ids, linked):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingle_set(text, words):
    found = text.lower().split() if text else []
    width = min(words, len(found))
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set()


def made_up_texts():
    """Random word sequences, families of edited copies, short and empty texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 150))) for _ in range(40)]
    for base in texts[:10]:
        for edits in (0, 1, 1, 2, 3, 5, 9):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return texts + ["one two", "One  TWO", "one", "", "   ", None, None]


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_text_components_equal_brute_force(spark, words, percent):
    texts = made_up_texts()
    sets = [shingle_set(t, words) for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = components(range(len(texts)), pairs)
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in expected}


def test_texts_that_share_exactly_the_least_part_link(spark):
    pairs = [[f"p{p}w{i}" for i in range(49)] for p in range(20)]
    texts = [" ".join(words[:24] + [middle] + words[25:]) for words in pairs for middle in ("one", "other")]  # 40 of 50 shingles
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(40)}


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(4, text, "x"), (2, text, "y"), (2, text, "y"), (7, "something else altogether", None), (None, text, "z"), (8, None, "n"), (9, "", "e")],
        "doc_id long, text string, component_id string")  # a column that is named like one of the results
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        [(2, text, "y"), (7, "something else altogether", None), (None, text, "z"), (8, None, "n"), (9, "", "e")], key=str)


def test_different_texts_with_one_id_are_judged_apart(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text + " more"), (5, text), (5, "something else altogether")], "doc_id long, text string")
    left = sorted(map(tuple, drop_near_duplicates(docs).collect()))
    assert len(left) == 2 and left[0][0] == 1 and left[1] == (5, "something else altogether")


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    nodes = random.Random(9).sample(range(201), 201)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_vector_components_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(60, 16))
    vectors = np.concatenate([centers + rng.normal(size=centers.shape) * s for s in (0, 0.05, 0.15, 0.3)])
    labels = [None if i % 50 == 49 else f"l{i % 3}" for i in range(len(vectors))]
    rows = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(1000, [0.0] * 16, "l0"), (1001, None, "l0"), (1002, [float("nan")] * 16, "l0"), (1003, [None] * 16, "l0"),
             (1004, rows[0][1], "l0")]
    usable = {i: (np.array(v), label) for i, v, label in rows if label and i not in range(1000, 1004)}
    pairs = [(a, b) for a in usable for b in usable if a > b and usable[a][1] == usable[b][1]
             and usable[a][0] @ usable[b][0] / np.linalg.norm(usable[a][0]) / np.linalg.norm(usable[b][0]) >= 0.93]
    expected = components([r[0] for r in rows], pairs)
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (sum(i in p for p in pairs), c, c == i) for i, c in expected.items()}


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label string")).count() == 0


def test_vectors_of_every_length_link_with_their_like(spark):
    rng = np.random.default_rng(8)
    bases = [rng.normal(size=size) for size in [16] * 60 + [5] * 20 + [1, 2, 40]]
    vectors = [b + rng.normal(size=len(b)) * 0.05 * k for b in bases for k in range(3)]
    rows = spark.createDataFrame([(i, v.tolist(), "l") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string")

    def linked(a, b):
        return len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93

    expected = {i: sum(linked(a, b) for b in vectors) - 1 for i, a in enumerate(vectors)}
    assert {r.vec_id: r.n_links for r in near_vectors(rows).collect()} == expected
