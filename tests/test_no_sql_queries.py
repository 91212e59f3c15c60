"""Queries without an exact expected result, checked against brute-force versions."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from lakeforge.plans import film_reports, films
from lakeforge.plans.star import star_schema


def test_approximate_median_rank_is_within_tolerance(spark, sf001):
    approx = {(r.focus_class, r.genre): (r.films, r.approx_median_revenue)
              for r in film_reports.approx_revenue_by_genre_pair(spark, sf001).collect()}
    m = films.FilmModel.from_raw(spark, sf001, materialize=False)
    pairs = m.with_members("genre", ["film_id", "focus_class", "revenue"]).toPandas()
    assert approx
    for (focus, genre), group in pairs.groupby(["focus_class", "genre"], dropna=False):
        key = (None if pd.isna(focus) else focus, genre)
        n, value = approx[key]
        values = sorted(group["revenue"].astype(float))
        assert n == len(values)
        middle = math.ceil(len(values) / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert ranks and min(abs(r - middle) for r in ranks) <= math.ceil(0.01 * len(values))


def test_star_grain_row_count_and_keys(spark, sf0001):
    credits = films.trusted_credits(spark, sf0001)
    details = films.trusted_details(spark, sf0001)
    tables = star_schema(credits, details)
    fact = tables["fact_star"]
    c = credits.toPandas()
    d = details.toPandas()
    c = c[c[["film_id", "rating", "votes", "release_year"]].notna().all(axis=1)]
    d = d[d[["imdb_id", "budget", "revenue"]].notna().all(axis=1)]
    per_credit = c.assign(g=c["genres"].map(lambda s: max(1, len(s.replace(" ", "").split(",")))))
    per_detail = d.assign(m=[max(1, len(a) if a is not None else 0) * max(1, len(b) if b is not None else 0)
                             for a, b in zip(d["production_companies"], d["production_countries"])])
    joined = per_credit.merge(per_detail, left_on="film_id", right_on="imdb_id")
    assert fact.count() == int((joined["g"] * joined["m"]).sum())
    assert fact.where(F.col("film_key").isNull() | F.col("artist_key").isNull()).count() == 0
    assert len(tables) == 8


def test_written_model_has_no_violations(spark, sf001):
    rows = film_reports.model_constraint_violations(spark, sf001).collect()
    assert len(rows) == 23 and all(r.violations == 0 for r in rows)
