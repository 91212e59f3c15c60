"""Hand-written edge cases for the cleaning and modelling decisions.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from lakeforge.plans import accidents, film_reports, films, names
from lakeforge.plans.box_office import parse_lines
from lakeforge.plans.films import CREDITS_RAW_SCHEMA, DETAILS_RAW_SCHEMA, FilmModel, clean_credits, clean_details


def credit(film_id, genres="Crime,Drama", artist="A", rating="7.0", votes="100", year="2000", runtime="100",
           title=" Film ", character="N", death="N"):
    return (film_id, title, title, year, runtime, genres, rating, votes, "actor", character, artist, "1950",
            death, "actor", "N")


def detail(id_tmdb, imdb_id, source="genre-80-2000-2004-1.json", budget=1000, revenue=3000, companies=None,
           countries=None, overview="o", collection=None, release=dt.date(2000, 1, 1)):
    return (id_tmdb, "T", release, overview, "/p", "/b", companies, countries, [Row(iso_639_1="en", name="English")],
            budget, revenue, 5.0, False, collection, "", imdb_id, "en", 1.0, "Released", "", False, source,
            dt.datetime(2024, 12, 27))


def model(spark, credit_rows, detail_rows) -> FilmModel:
    c = clean_credits(spark.createDataFrame(credit_rows, CREDITS_RAW_SCHEMA))
    d = clean_details(spark.createDataFrame(detail_rows, DETAILS_RAW_SCHEMA))
    return FilmModel(c, d)


def test_empty_lists_stay_in_fact_without_bridge_rows(spark):
    m = model(spark, [credit("tt1")], [detail(1, "tt1", companies=[], countries=None)])
    assert m.films.count() == 1
    assert m.company_pairs.count() == 0 and m.country_pairs.count() == 0


def test_franchise_counts_distinct_films_not_exploded_rows(spark):
    companies = [Row(name="C1", id=1), Row(name="C2", id=2)]
    countries = [Row(iso_3166_1="BR", name="Brazil"), Row(iso_3166_1="PT", name="Portugal")]
    coll = Row(id=9, name="Saga")
    m = model(spark, [credit("tt1", artist=a) for a in "ABC"],
              [detail(1, "tt1", companies=companies, countries=countries, collection=coll)])
    rows = m.franchise_dim.collect()
    assert [(r.collection_id, r.films) for r in rows] == [(9, 1)]


def test_film_in_two_genre_files_is_one_fact_row(spark):
    m = model(spark, [credit("tt1", genres="Crime,War"), credit("tt2")],
              [detail(1, "tt1"), detail(1, "tt1", source="genre-10752-2000-2004-1.json"),
               detail(2, "tt2", overview="o"), detail(3, "tt3", overview=None)])
    fact = m.fact.collect()
    assert sorted(r.film_id for r in fact) == ["tt1", "tt2"]
    assert [r.film_key for r in sorted(fact, key=lambda r: r.film_id)] == [1, 2]


def test_money_beyond_32_bits_zero_budget_and_zero_runtime(spark):
    m = model(spark, [credit("tt1", runtime="0"), credit("tt2")],
              [detail(1, "tt1", budget=1000, revenue=3_000_000_000), detail(2, "tt2", budget=0)])
    rows = {r.film_id: r for r in m.films.collect()}
    assert rows["tt1"].revenue == 3_000_000_000
    assert rows["tt1"].profit_per_minute is None and rows["tt1"].votes_per_minute is None
    assert "tt2" not in rows  # a zero budget is unknown, and the fact requires a budget


def test_roi_is_null_without_budget(spark):
    df = spark.createDataFrame([(100, 0), (300, 100)], "revenue long, budget long")
    from lakeforge.functions.finance import roi
    assert [r[0] for r in df.select(roi()).collect()] == [None, 2.0]


def test_genre_spellings(spark):
    m = model(spark, [credit("tt1", genres="Crime, War"), credit("tt2", genres="Guerra,Drama")],
              [detail(1, "tt1"), detail(2, "tt2")])
    rows = {r.film_id: r.focus_class for r in m.films.collect()}
    assert rows == {"tt1": "crime&war", "tt2": None}
    pairs = sorted((r.film_id, r.genre) for r in m.genre_pairs.collect())
    assert pairs == [("tt2", "Drama"), ("tt2", "Guerra")]


def test_credit_numbers_and_placeholders(spark):
    raw = spark.createDataFrame([credit("tt1", rating="7,5", votes="", year="N", character="N"),
                                 credit("tt1", rating="7,5", votes="", year="N", character="N")],
                                CREDITS_RAW_SCHEMA)
    rows = clean_credits(raw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.rating, r.votes, r.release_year, r.character, r.title) == (None, None, None, None, "film")


def test_titles_normalised_after_deduplication(spark):
    raw = spark.createDataFrame([credit("tt1", title=" Film "), credit("tt1", title="Film")], CREDITS_RAW_SCHEMA)
    assert clean_credits(raw).count() == 2


def test_genre_from_file_name(spark):
    df = spark.createDataFrame([("genre-10752-1980-1984-1.json",), ("genre-80-1980-1984-2.json",), ("x.json",)],
                               "source_file string")
    got = [r[0] for r in df.select(films.genre_of_file()).collect()]
    assert got == ["War", "Crime", None]


def test_day_first_dates_and_unicode_trim(spark):
    # made-up accident reports: one valid date, one impossible date, one placeholder date
    rows = [(1, "1/2/2023", None, "1/2/2023", "1/1/2000", "1-A", "Male", "SP", "x"),
            (2, "31/02/2023", None, "31/02/2023", "1/1/2000", "\t1-A ", "Male", "SP", "x"),
            (3, "00/00/0000", None, "00/00/0000", "1/1/2000", "{ñ class}", "Female", "SP", "x")]
    raw = spark.createDataFrame(rows, "report_id long, accident_date string, leave_date string, "
                                      "accident_date_1 string, birth_date string, occupation string, sex string, "
                                      "state string, injury string")
    out = {r.report_id: r for r in accidents.clean_reports(raw).collect()}
    assert out[1].accident_date == dt.date(2023, 2, 1) and out[1].age == 23
    assert out[2].accident_date is None and out[2].occupation == "1-A"
    assert out[3].accident_date is None and out[3].occupation is None


def test_csv_quotes_widths_and_bad_numbers(spark):
    # made-up box-office lines
    lines = spark.createDataFrame([
        ("f.csv", 1, "Actor,Total Gross,Number of Movies,Average per Movie,#1 Movie,Gross"),
        ("f.csv", 2, '"Smith, Jr.",10.5,2,5.25,Film,7.0'),
        ("f.csv", 3, "Short,1.0,1"),
        ("f.csv", 4, "Long,1,1,1,F,1,extra"),
        ("f.csv", 5, " Pad , n/a , 3 , 1.0 , Film , 2.0 "),
    ], "file_name string, line_no int, line string")
    rows, bad = parse_lines(lines)
    got = {r.line_no: r for r in rows.collect()}
    assert sorted(got) == [2, 5]
    assert got[2].actor == "Smith, Jr." and got[2].movies == 2
    assert got[5].actor == "Pad" and got[5].total_gross is None and got[5].top_movie == "Film"
    assert rows.count() == 2
    assert sorted((r.line_no, r.cells) for r in bad.collect()) == [(3, 3), (4, 7)]


def test_top_k_ties_at_boundary_and_rank_ties(spark):
    from lakeforge.operators.ranking import rank_top_n, top_k
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 5), ("d", 1)], "k string, v int")
    assert [r.k for r in top_k(df, [F.col("v").desc(), F.col("k")], 2).orderBy("position").collect()] == ["a", "b"]
    ranked = rank_top_n(df.withColumn("g", F.lit(1)), ["g"], ["k"], "v", 2)
    assert ranked.count() == 3


def test_lowest_seller_total_not_multiplied_by_dependents(spark, tmp_path):
    from lakeforge.plans import store
    root = str(tmp_path)
    spark.createDataFrame([(1, "S1", 1.0), (2, "S2", 2.0)],
                          "seller_id long, seller_name string, commission_pct double") \
        .selectExpr("seller_id", "seller_name", "cast(commission_pct as decimal(5,2)) commission_pct") \
        .write.parquet(f"{root}/sellers.parquet")
    spark.createDataFrame([(10, "D1", dt.date(2010, 1, 1), 1), (11, "D2", dt.date(2012, 1, 1), 1),
                           (12, "D3", dt.date(2012, 1, 1), 2)],
                          "dependent_id long, dependent_name string, birth_date date, seller_id long") \
        .write.parquet(f"{root}/seller_dependents.parquet")
    spark.createDataFrame([(1, 1, 2, "completed"), (2, 2, 5, "completed"), (3, 1, 100, "cancelled")],
                          "sale_id long, seller_id long, quantity int, status string") \
        .selectExpr("*", "cast(10.00 as decimal(10,2)) unit_price").write.parquet(f"{root}/store_orders.parquet")
    rows = store.lowest_seller_dependents(spark, root).collect()
    assert sorted(r.dependent_id for r in rows) == [10, 11]
    assert {float(r.total) for r in rows} == {20.0}


def test_cohort_census_covers_all_pairs(spark, tmp_path):
    reg = spark.createDataFrame([(f"n{i}", "F", 1, 2000) for i in range(50)], "name string, sex string, total int, year int")
    people = names.people(spark, reg, n=200_000, seed=7)
    census = names.census(people).collect()
    assert len(census) == 52
    assert sum(r.people for r in census) == 200_000
    again = names.people(spark, reg, n=1000, seed=7).orderBy("person_id").collect()
    assert again == names.people(spark, reg, n=1000, seed=7).orderBy("person_id").collect()
    sql = {(r.country, r.generation): r.people for r in names.census_sql(spark, people).collect()}
    assert sql == {(r.country, r.generation): r.people for r in census}


def test_quantile_fallback_free_median_matches_exact(spark):
    films_df = spark.createDataFrame([(float(i % 7), "g" if i % 3 else None) for i in range(1001)],
                                     "v double, k string")
    from lakeforge.operators.quantiles import exact_quantiles
    got = {r.k: r.m for r in exact_quantiles(films_df, ["k"], "v", {"m": 0.5}).collect()}
    exact = {r.k: r.m for r in films_df.groupBy("k").agg(F.median("v").alias("m")).collect()}
    assert got == exact


def test_reports_run_on_empty_model(spark):
    m = model(spark, [credit("tt1")], [detail(1, "tt9")])
    assert m.films.count() == 0
    assert film_reports.revenue_by_genre_pair_of(m).count() == 0


def test_a_film_counts_with_one_rating_for_all_its_artists(spark):
    rows = spark.createDataFrame([("f1", "A", 7.0), ("f1", "B", 9.0), ("f2", "B", 8.0), ("f3", "A", None)],
                                 "film_id string, artist_name string, rating double")
    found = {r.artist_name: r.top_ratings for r in films.top_three_ratings(rows).collect()}
    assert found == {"A": [7.0], "B": [8.0, 7.0]}


def test_repeated_headers_never_meet_an_existing_name():
    from lakeforge.operators.clean import dedupe_names
    assert dedupe_names(["x", "x", "x_1", "y", "x"]) == ["x", "x_2", "x_1", "y", "x_3"]
