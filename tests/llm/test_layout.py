"""Sharding, mixing, packing and the whole pipeline on small rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from lakeforge.llm.mixing import mix, take_mix, word_count
from lakeforge.llm.packing import pack_documents, sequences
from lakeforge.llm.sharding import assign_shards


@pytest.fixture()
def tokenizer(scratch):
    """A tokenizer with one id for each of a few words."""
    own = Tokenizer(models.WordLevel({"[UNK]": 1, **{f"w{i}": i + 2 for i in range(50)}}, unk_token="[UNK]"))
    own.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    path = f"{scratch}/word_bpe_49k.json"
    own.save(path)
    return path


def test_even_shards_keep_equal_texts_together(spark):
    texts = ["same"] * 40 + ["pair", "pair"] * 10 + [f"text {i}" for i in range(139)] + [None, None, "", ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = assign_shards(docs, 4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    counts = [len(s) for s in slots.values()]
    assert sum(counts) == len(texts) and len(counts) == 4 and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(Counter(r.shard for r in rows if r.doc_id < 40).values()) >= 36
    assert {r.size for r in rows if texts[r.doc_id] in (None, "")} == {1}


@pytest.mark.parametrize("pairs, single", [(750, 100), (800, 0)])
def test_only_groups_that_do_not_fit_are_split(spark, pairs, single):
    texts = ["hot"] * 800 + [f"pair {i // 2}" for i in range(2 * pairs)] + [f"text {i}" for i in range(single)] + ["large"] * 300
    rows = assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    shards = defaultdict(set)
    for r in rows:
        shards[texts[r.doc_id]].add(r.shard)
    assert [t for t, found in shards.items() if len(found) > 1] == ["hot"]
    counts = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and len(counts) == 8 and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in counts.items() for i in range(n)}


@pytest.mark.parametrize("texts", [[], ["one"], ["copy"] * 30])
def test_shards_of_few_or_equal_documents(spark, texts):
    rows = assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == len(texts)
    assert max(counts.values(), default=0) - min((counts[s] for s in range(8)), default=0) <= 1


def targets_by_steps(sizes, weights=(5, 2, 1), most=3):
    """Share out by weight, again and again, what full sources leave."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        rest, live = total - sum(full.values()), [s for s in names if s not in full]
        share = {s: rest * weight[s] / sum(weight[x] for x in live) for s in live}
        over = {s: most * sizes[s] for s in live if share[s] > most * sizes[s]}
        if not over:
            return {**full, **share}
        full |= over


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)), rng.choice(["a", "b", "b", "b", "c", "d", None]), "x") for i in range(600)]
    rows += [(600, None, "a", "x"), (601, "", None, "x"), (1, rows[1][1], rows[1][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = mix(docs).collect()
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    expected, taken = targets_by_steps(sizes), Counter()
    for r in mixed:
        taken[r.source] += r.mix.taken
        assert r.mix.taken <= 3 * r.mix.size and r.mix.source_size == sizes[r.source]
        assert r.mix.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    assert sorted(map(str, mixed)) == sorted(map(str, mix(docs.repartition(5)).collect()))

    corpus = take_mix(docs)
    assert corpus.columns == docs.columns
    words = {r.source: r.n for r in corpus.groupBy("source").agg({"doc_id": "count"}).drop("count(doc_id)").join(
        corpus.select("source", word_count(corpus.text).alias("n")).groupBy("source").sum("n").withColumnRenamed("sum(n)", "n"), "source").collect()}
    assert words == {s: n for s, n in taken.items() if s is not None}


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(docs).count() == take_mix(docs).count() == 0


def test_packed_ids_round_trip(spark, tokenizer):
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(50)}" for _ in range(rng.choice([0, 1, 5, 20, 31, 32, 33, 100]))) for _ in range(200)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    packed = pack_documents(docs, tokenizer, length=32, keep_ids=True).checkpoint()
    whole = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    ids = defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += whole[r.sequence_id][r.offset:r.offset + r.length]
    assert dict(ids) == {i: [int(w[1:]) + 2 for w in (t or "").split()] + [0] for i, t in enumerate(texts)}
    total = sum(map(len, ids.values()))
    assert len(whole) <= 1.05 * total / 32 + 2
    assert pack_documents(docs.limit(0), tokenizer).count() == 0


def test_pipeline_from_documents_to_sequences(spark, scratch, tokenizer, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", scratch)
    rng = random.Random(8)
    words = {"aa": ["kalo", "mitu", "neka", "lomi", "tune"], "bb": ["schung", "terber", "einung", "berein", "terein"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=60)), lang, "s1" if i % 3 else "s2", 5) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(500, rows[0][1], "aa", "s1", 5), (501, None, None, None, None), (502, "", "aa", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    found = {r.doc_id for r in packed}
    assert found <= set(range(120)) and len(found) > 60
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
