"""Empty inputs and awkward column names: every query with expected-result SQL runs on empty
tables and still matches; generic operators accept names with dots, spaces, accents and '%'."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from lakeforge.operators import aggregates, clean, ranking
from lakeforge.operators.keys import surrogate_keys
from lakeforge.operators.quantiles import grouped_with_quantiles

from tests.test_expected_sql import CASES


@pytest.fixture(scope="module")
def empty_root(spark, sf0001):
    root = tempfile.mkdtemp(prefix="lakeforge-empty-")
    for f in os.listdir(sf0001):
        if f.endswith(".parquet"):
            spark.read.parquet(os.path.join(sf0001, f)).limit(0).coalesce(1).write.parquet(os.path.join(root, f))
    return root


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_empty_tables(spark, empty_root, query, sql):
    ok, message = compare(query(spark, empty_root), sql, empty_root)
    assert ok, message


def test_operators_accept_awkward_names(spark):
    df = spark.createDataFrame([("x", 1.0, ""), ("x", 3.0, "b"), ("y", None, "c")],
                               "`país.código` string, `% share` double, `nome do campo` string")
    names = df.columns
    out = clean.blank_to_null(df)
    assert out.where(F.col("`nome do campo`").isNull()).count() == 1
    assert clean.filter_membership(df, names[0], ["x"]).count() == 2
    stats = aggregates.group_stats(df, [names[0]], names[1]).collect()
    assert {r[0]: r["rows"] for r in stats} == {"x": 2, "y": 1}
    shared = aggregates.attach_share(df, names[0], "share")
    assert shared.count() == 3
    keyed = surrogate_keys(df, [names[0], names[2]], "k")
    assert sorted(r.k for r in keyed.collect()) == [1, 2, 3]
    med = grouped_with_quantiles(df, [names[0]], [F.count(F.lit(1)).alias("n")], {"m": (names[1], 0.5)})
    assert {r[0]: r.m for r in med.collect()} == {"x": 2.0, "y": None}
    first = ranking.dedup_keep_first(df, [names[0]], [names[2]])
    assert first.count() == 2
