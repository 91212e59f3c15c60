"""Readers over files written from the sf0.01 tables, and the small-file helpers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import normalized_rows
from lakeforge.sources import readers, sinks


def test_typed_csv_round_trip(spark, sf001, scratch):
    orders = spark.read.parquet(os.path.join(sf001, "orders.parquet")).select("o_orderkey", "o_custkey",
                                                                               "o_totalprice", "o_orderpriority")
    path = os.path.join(scratch, "orders_csv")
    sinks.csv_sink(orders, path, sep="|")
    schema = T.StructType([T.StructField("o_orderkey", T.LongType()), T.StructField("o_custkey", T.LongType()),
                           T.StructField("o_totalprice", T.DoubleType()),
                           T.StructField("o_orderpriority", T.StringType())])
    back = readers.csv_scan_typed(spark, path, schema, sep="|")
    assert normalized_rows(back.collect()) == normalized_rows(orders.collect())


def test_inferred_csv_renames_repeated_headers(spark, scratch):
    path = os.path.join(scratch, "dup.csv")
    with open(path, "w", encoding="utf-8") as fh:  # made-up rows
        fh.write("Data;Sexo;Data\n1/2/2023;Male;1/2/2023\n")
    df = readers.csv_scan_inferred(spark, path, sep=";")
    assert df.columns == ["Data", "Sexo", "Data_1"]


def test_quarantine_split(spark):
    lines = spark.createDataFrame([("a,1,x",), ('"b, c",2,y',), ("short,1",), ("d,n/a,z",)], "line string")
    good, bad = readers.csv_quarantine(lines, ["name", "n", "tag"], {"n": "int"})
    assert sorted((r.name, r.n) for r in good.collect()) == [("a", 1), ("b, c", 2), ("d", None)]
    assert [(r.text, r.cells) for r in bad.collect()] == [("short,1", 2)]
    assert good.count() == 3


def test_nested_json_text_and_lineage(spark, sf001, scratch):
    details = spark.read.parquet(os.path.join(sf001, "film_details.parquet")).select(
        "id_tmdb", "production_companies", "belongs_to_collection")
    path = os.path.join(scratch, "genre-80-1950-1954-1")
    details.coalesce(1).write.json(path)
    back = readers.json_scan_nested(spark, path, details.schema, multiline=False)
    assert normalized_rows(back.collect()) == normalized_rows(details.collect())
    landed = os.path.join(scratch, "genre-80-a")  # the folder's code must not be taken for the file's
    os.mkdir(landed)
    with open(os.path.join(landed, "genre-10752-b.json"), "w") as out:
        out.write('{"id_tmdb": 1}')
    lined = readers.file_lineage(spark.read.json(landed), {"code": r"genre-([0-9]+)-"})
    assert [r.code for r in lined.collect()] == ["10752"]
    text = os.path.join(scratch, "names")
    spark.read.parquet(os.path.join(sf001, "customer.parquet")).select("c_name").write.text(text)
    assert readers.text_scan(spark, text, "c_name").count() == 1500
    assert readers.parquet_scan(spark, os.path.join(sf001, "lineitem.parquet"),
                                T.StructType([T.StructField("l_orderkey", T.LongType())])).columns == ["l_orderkey"]


def test_sql_view_and_catalog(spark, sf001, scratch):
    orders = spark.read.parquet(os.path.join(sf001, "orders.parquet"))
    out = sinks.sql_view(spark, {"o": orders}, "SELECT o_orderstatus, count(*) AS n FROM o GROUP BY 1")
    assert out.agg(F.sum("n")).first()[0] == orders.count()
    path = os.path.join(scratch, "orders_by_status")
    sinks.parquet_sink(orders, path, by=["o_orderstatus"])
    assert sinks.catalog_table(spark, "orders_by_status", path).count() == orders.count()
