"""Generic operators against brute-force versions on small generated inputs."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeforge.operators import aggregates, clean, joins, quality, ranking, sets
from lakeforge.operators.keys import surrogate_keys
from lakeforge.operators.quantiles import exact_quantiles, grouped_with_quantiles

VALUES = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                            st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6))),
                  min_size=0, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=VALUES, q=st.sampled_from([0.0, 0.25, 0.5, 0.9, 1.0]))
def test_exact_quantiles_match_numpy(spark, rows, q):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.x for r in exact_quantiles(df, ["k"], "v", {"x": q}, accuracy=100).collect()}
    for key in {k for k, _ in rows}:
        vals = [v for k, v in rows if k == key and v is not None]
        if not vals:
            assert key not in got or got[key] is None
            continue
        assert np.isclose(got[key], np.quantile(vals, q, method="linear"), rtol=1e-9, atol=1e-9)


def test_quantile_bracket_rescue_keeps_exactness(spark):
    # a very coarse sketch (accuracy 2) makes most brackets miss; the exact rescue must answer
    rows = [("g", float(i * 37 % 101)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = exact_quantiles(df, ["k"], "v", {"m": 0.5, "p": 0.9}, accuracy=2).first()
    vals = [v for _, v in rows]
    assert got.m == np.median(vals) and np.isclose(got.p, np.quantile(vals, 0.9))


def test_grouped_quantiles_without_keys(spark):
    df = spark.createDataFrame([(float(i),) for i in range(10)], "v double")
    r = grouped_with_quantiles(df, [], [F.count("*").alias("n")], {"med": ("v", 0.5)}).first()
    assert (r.n, r.med) == (10, 4.5)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.one_of(st.none(), st.text(max_size=3)), unique=True, max_size=40))
def test_surrogate_keys_equal_row_number(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "s string")
    got = sorted((r.key, r.s) for r in surrogate_keys(df, ["s"], "key", partitions=4).collect())
    expected = sorted(keys, key=lambda s: (s is not None, (s or "").encode("utf-8")))
    assert [s for _, s in got] == expected
    assert [k for k, _ in got] == list(range(1, len(keys) + 1))


def test_collapse_first_takes_first_non_null(spark):
    df = spark.createDataFrame([(1, "b", None), (1, "a", None), (1, "c", 3), (2, None, None)],
                               "k int, o string, v int")
    got = {r.k: r.v for r in aggregates.collapse_first(df, "k", ["o"], ["v"]).collect()}
    assert got == {1: 3, 2: None}


def test_merge_sets_empty_is_blank(spark):
    df = spark.createDataFrame([("x", None, 1), ("x", "b", None), ("x", "a", 2), ("y", None, None)],
                               "k string, s string, n int")
    got = {r.k: (r.s, r.lo) for r in aggregates.merge_sets(df, "k", {"s": "s"}, mins={"lo": "n"}).collect()}
    assert got == {"x": ("a|b", 1), "y": ("", None)}


def test_word_count_first_appearance_and_unicode_space(spark):
    df = spark.createDataFrame([(1, "War war War"), (2, "peace\tWar")], "o int, t string")
    got = [(r.word, r.n) for r in aggregates.word_count(df, "t", order="o").collect()]
    assert got == [("War", 3), ("war", 1), ("peace", 1)]


def test_shares_and_common_values(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "a int")
    shared = aggregates.attach_share(df, "a", "share")
    assert sorted((r.a, r.share) for r in shared.collect() if r.a) == [(1, 60.0), (1, 60.0), (1, 60.0), (2, 20.0)]
    assert [r.a for r in aggregates.common_values(shared, "a", "share").collect()] == [1]


def test_repair_shifted_rows(spark):
    df = spark.createDataFrame([("app", "4.1", "10", None), ("app", "GAME", "4.1", "x")], "a string, b string, c string, d string")
    out = clean.repair_shifted_rows(df, F.col("d").isNull(), ["a", "b", "c", "d"], "b").collect()
    assert tuple(out[0]) == ("app", None, "4.1", "10") and tuple(out[1]) == ("app", "GAME", "4.1", "x")


def test_joins_and_sets(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    child = spark.createDataFrame([(1,), (1,), (3,)], "k int")
    counts = {r.k: r.children for r in joins.count_children(parents, child, ["k"]).collect()}
    assert counts == {1: 2, 2: 0, 3: 1}
    assert [r.k for r in joins.childless_parents(parents, child, ["k"]).collect()] == [2]
    assert sorted(r.k for r in sets.intersect_rows(parents, child).collect()) == [1, 3]
    both = sets.union_by_name([parents, child.withColumn("x", F.lit(1))])
    assert both.count() == 6 and both.where(F.col("x").isNull()).count() == 3
    assert [r.k for r in joins.above_average(parents, "k").collect()] == [3]


def test_top_k_total_and_max_rows(spark):
    df = spark.createDataFrame([(q,) for q in [8, 8, 6, 4, 2, 2, 1, 10]], "q int")
    r = ranking.top_k_total(df, "q", F.col("q") % 2 == 0, 5).first()
    assert r["values"] == [10, 8, 8, 6, 4] and r.total == 36
    assert ranking.max_rows(df, "q").count() == 1


def test_check_constraints_counts_duplicates_and_orphans(spark):
    dim = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    fact = spark.createDataFrame([(1, 1), (2, 5), (3, None)], "id int, k int")
    out = {(r.table_name, r.rule): r.violations for r in quality.check_constraints(
        {"dim": dim, "fact": fact},
        {"dim": quality.TableRules(["k"]), "fact": quality.TableRules(["id"], {"k": ("dim", "k")})}).collect()}
    assert out == {("dim", "primary_key"): 2, ("fact", "primary_key"): 0, ("fact", "fk_k"): 1}


def test_file_counts_rollup_levels(spark):
    df = spark.createDataFrame([("A", "f1"), ("A", "f1"), (None, "f2")], "g string, f string")
    got = sorted(((r.g, r.f, r.level, r.records) for r in quality.file_counts(df, "g", "f").collect()),
                 key=str)
    assert (None, None, 3, 3) in got and (None, None, 1, 1) in got and ("A", "f1", 0, 2) in got


def test_distributed_lag_equals_window_lag(spark):
    from pyspark.sql import Window
    from lakeforge.operators.windows import distributed_lag
    rows = [("hot" if i % 2 else f"k{i % 5}", i * 7 % 97, float(i)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, o int, v double").repartition(5)
    got = {(r.k, r.o, r.v): r.prev for r in distributed_lag(df, ["k"], ["o", "v"], "v", "prev").collect()}
    w = Window.partitionBy("k").orderBy("o", "v")
    exp = {(r.k, r.o, r.v): r.prev for r in df.withColumn("prev", F.lag("v").over(w)).collect()}
    assert got == exp
