"""Frame-level reshaping and generic modelling operators on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators import model, reshape


def test_parse_dates_skips_absent_columns(spark):
    df = spark.createDataFrame([("1/2/2023", "x")], "a string, b string")
    out = reshape.parse_dates(df, ["a", "missing"]).first()
    assert out.a == dt.date(2023, 2, 1) and out.b == "x"


def test_financial_metrics(spark):
    df = spark.createDataFrame([(300, 100, 0, 10), (50, 0, 10, 5)], "revenue long, budget long, runtime_minutes int, votes int")
    rows = reshape.financial_metrics(df).collect()
    assert (rows[0].profit, rows[0].roi, rows[0].profit_per_minute) == (200, 2.0, None)
    assert (rows[1].roi, rows[1].votes_per_minute) == (None, 0.5)


def test_explode_nested_keeps_or_drops_empty(spark):
    schema = "id int, a array<struct<x:int>>, b array<string>"
    df = spark.createDataFrame([(1, [{"x": 1}, {"x": 2}], ["p"]), (2, None, ["q"]), (3, [], None)], schema)
    assert reshape.explode_nested(df, ["a", "b"]).count() == 4
    assert reshape.explode_nested(df, ["a", "b"], keep_empty=False).count() == 2
    assert "a_x" in reshape.explode_nested(df, ["a"]).columns


def test_json_project_prunes_and_defaults_lists(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("tags", T.ArrayType(T.StringType()))])
    df = spark.createDataFrame([(1, '{"id": 5, "extra": 1}'), (2, '{"id": 6, "tags": ["a"]}')], "k int, p string")
    rows = {r.k: r for r in reshape.json_project(df, "p", schema, ["tags"]).collect()}
    assert rows[1].tags == [] and rows[2].tags == ["a"] and rows[1].id == 5


def test_zip_scores_and_maps(spark):
    df = spark.createDataFrame([(1, [1, 2, 3], ["a", "b", "c"], [5.0, 9.0])], "k int, x array<int>, y array<string>, s array<double>")
    z = reshape.zip_to_rows(df.drop("s"), ["x", "y"]).orderBy("index").collect()
    assert [(r["index"], r.x, r.y) for r in z] == [(0, 1, "a"), (1, 2, "b"), (2, 3, "c")]
    t = reshape.top_scores_mean(df, "s").first()
    assert t.top_scores == [9.0, 5.0] and t.top_scores_mean == 14.0 / 3
    m = spark.createDataFrame([({"a": 1, "b": 1, "c": 2},)], "m map<string,int>")
    assert sorted(r.value for r in reshape.distinct_map_values(m, "m").collect()) == [1, 2]
    packed = spark.createDataFrame([("1, 2,3,4",)], "p string")
    assert reshape.map_filter_sum(packed, "p", lambda x: x * 2, lambda x: x > 4).first().total == 14


def test_dimension_fact_keys_and_bridge(spark):
    films = spark.createDataFrame([("f1", "en", ["x", "y"]), ("f2", None, ["y", None]), ("f3", "pt", None)],
                                  "film string, lang string, tags array<string>")
    lang = model.build_dimension(films, ["lang"], "lang_key")
    assert sorted((r.lang_key, r.lang) for r in lang.collect()) == [(1, None), (2, "en"), (3, "pt")]
    fact = model.build_fact(films, "film_key", {"n_tags": F.size("tags")}, ["film"])
    resolved = model.resolve_keys(fact, {"lang_key": (lang, ["lang"])})
    assert sorted((r.film, r.lang_key) for r in resolved.collect()) == [("f1", 2), ("f2", 1), ("f3", 3)]
    pairs = films.select("film", F.explode("tags").alias("tag"))
    tag_dim = model.build_dimension(pairs, ["tag"], "tag_key", drop_null=True)
    bridge = model.build_bridge(pairs, fact, tag_dim, "film_key", "film", "tag", "tag_key")
    assert bridge.count() == 3
    counted = model.counted_dimension(pairs, ["tag"], "film", "tag_key", "films")
    assert sorted((r.tag, r.films) for r in counted.collect()) == [("x", 1), ("y", 2)]
    names = model.star_views({"fact": resolved}, {"v_fact": ("fact", ["film_key", "lang_key"])})
    assert spark.table(names[0]).count() == 3


def test_entities_profile_and_dependents(spark):
    wide = spark.createDataFrame([(1, "Ann", "SP"), (1, "ann", "SP"), (2, "Bob", None)], "cid int, name string, st string")
    ents = model.normalize_entities(wide, {"customer": ("cid", ["name", "st"])})
    assert ents["customer"].count() == 2
    prof = reshape.sample_profile(spark.createDataFrame([(1.0,), (2.0,), (None,)], "v double"), ["v"]).first()
    assert (prof.n, prof.nulls, prof.p50) == (2, 1, 1.5)
    facts = spark.createDataFrame([(1, 5), (1, 5), (2, 3), (3, 1)], "k int, amount int")
    deps = spark.createDataFrame([(1, "d1"), (2, "d2"), (2, "d3")], "k int, dep string")
    got = reshape.dependents_of_lowest(facts, deps, "k", F.col("amount")).collect()
    assert sorted(r.dep for r in got) == ["d2", "d3"] and {r.total for r in got} == {3}
    shares = spark.createDataFrame([(1, 50.0), (2, 10.0), (3, 40.0)], "v int, s double")
    assert sorted(r.v for r in reshape.flag_common(shares, "v", "s").where("common").collect()) == [1, 3]
