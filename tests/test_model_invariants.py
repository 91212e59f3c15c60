"""Invariants of the Refined model over the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeforge.plans.films import FilmModel


@pytest.fixture(scope="module")
def model(spark, sf001):
    return FilmModel.from_raw(spark, sf001)


def test_one_fact_row_per_film(model):
    fact = model.fact
    assert fact.count() == fact.select("film_id").distinct().count()


def test_bridges_have_unique_pairs_and_no_orphans(model):
    tables = model.tables()
    for name in ["bridge_film_artist", "bridge_film_genre", "bridge_film_country", "bridge_film_company"]:
        b = tables[name]
        key = [c for c in b.columns if c.endswith("_key") and c != "film_key"][0]
        assert b.count() == b.select("film_key", key).distinct().count()
        assert b.join(tables["fact_film"], "film_key", "left_anti").count() == 0


def test_revenue_conserved_from_details(model):
    films = model.films.agg(F.sum("revenue")).first()[0]
    fact = model.fact.agg(F.sum("revenue")).first()[0]
    assert films == fact


def test_constraints_hold(model):
    from lakeforge.operators.quality import check_constraints, galaxy_constraints
    rows = check_constraints(model.tables(), galaxy_constraints()).collect()
    assert rows and all(r.violations == 0 for r in rows)
