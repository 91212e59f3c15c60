"""Jobs that write tables: what they wrote is read back and compared with the queries over the same rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lakeforge.plans import accidents, apps, box_office, extraction, film_lake, rentals, store
from lakeforge.sources import sinks
from tests.oracle import normalized_rows


def same(a, b):
    assert a.columns == b.columns and normalized_rows(a.collect()) == normalized_rows(b.collect())


def test_accident_job(spark, sf001, scratch):
    raw = f"{sf001}/accident_reports.parquet"
    accidents.run_accident_job(spark, raw, scratch)
    same(spark.read.parquet(f"{scratch}/sex_split"), accidents.accident_sex_split(spark, sf001))
    same(spark.read.parquet(f"{scratch}/age_stats"), accidents.accident_age_stats(spark, sf001))
    kept = spark.read.csv(f"{scratch}/filtered", sep=";", header=True, inferSchema=True)
    same(kept.select("report_id", "age"), accidents.accident_indicators(spark, sf001).select("report_id", "age"))
    assert spark.read.csv(f"{scratch}/treated", sep=";", header=True).count() == spark.read.parquet(raw).count()


def test_catalog_job(spark, sf001, scratch):
    raw = f"{sf001}/app_listings.parquet"
    apps.run_catalog_job(spark, raw, f"{scratch}/clean", f"{scratch}/repaired")
    same(spark.read.parquet(f"{scratch}/clean"), apps.clean_catalog(spark.read.parquet(raw)))
    same(spark.read.parquet(f"{scratch}/repaired"), apps.repaired_lines(spark.read.parquet(raw)))


def test_parsed_lines_and_quarantine(spark, sf001, scratch):
    raw = f"{sf001}/actor_lines.parquet"
    box_office.write_parsed(spark, raw, f"{scratch}/rows", f"{scratch}/bad")
    rows, bad = box_office.parse_lines(spark.read.parquet(raw))
    same(spark.read.parquet(f"{scratch}/rows"), rows)
    same(spark.read.parquet(f"{scratch}/bad"), bad)


def test_lookup_and_its_rejects(spark, sf001, scratch):
    lookup = extraction.detail_lookup(spark, sf001)
    extraction.write_lookup(lookup, f"{scratch}/matched", f"{scratch}/rejects")
    matched, rejects = spark.read.parquet(f"{scratch}/matched"), spark.read.parquet(f"{scratch}/rejects")
    same(matched.unionByName(rejects), lookup)
    assert matched.where("not has_details").isEmpty() and rejects.where("has_details").isEmpty()


def test_entity_tables_and_views(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/store_orders.parquet")
    paths = store.write_entities(spark, orders, scratch)
    for name in ("customer", "product", "seller"):
        written = spark.read.parquet(paths[name])
        assert written.count() == orders.select(f"{name}_id").distinct().count()
    joined = spark.sql("""SELECT count(*) AS n FROM fact_sale JOIN dim_customer USING (customer_id)
                          JOIN dim_product USING (product_id) JOIN dim_seller USING (seller_id)""").first()
    assert joined.n == orders.count()


def test_rentals_with_broken_keys_are_refused(spark, sf0001, scratch):
    import pytest
    wide = spark.read.parquet(f"{sf0001}/car_rentals.parquet")
    with pytest.raises(rentals.BrokenKeys):
        rentals.run_rental_job(spark, wide.union(wide.limit(1)), scratch)


def test_hot_values_are_written_by_as_many_tasks_as_they_need(spark, scratch):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, "hot").otherwise(F.col("id").cast("string")).alias("part"))
    joining = "spark.sql.adaptive.coalescePartitions.enabled"  # of tasks with little data, as all are here
    spark.conf.set(joining, "false")
    sinks.split_by_source_sink(rows, scratch, "part", rows=100)
    spark.conf.set(joining, "true")
    files = spark.read.parquet(scratch).select("part", F.input_file_name().alias("file"))
    per = {r.part: r.files for r in files.groupBy("part").agg(F.count_distinct("file").alias("files")).collect()}
    assert 4 <= per.pop("hot") <= 9 and set(per.values()) == {1}
    assert files.count() == 1000


def test_film_lake_from_raw_files(spark, scratch):
    """A small made-up export and two detail files whose records lack different fields."""
    import os
    os.makedirs(f"{scratch}/credits"), os.makedirs(f"{scratch}/details")
    header = "|".join(film_lake.films.CREDIT_COLUMNS)
    cells = ["tt1", '" The ""Big"" | Job\n2 "', "x", "1999", "100", "Crime,Drama", "7.5", "900", "actor", "N", "Ann Lee", "1970", "", "actor", "tt1"]
    broken = ["tt2", "Other", "x", "19x9", "0", "War", "7,5", "10", "actress", "N", "Bea", "", "", "", "N"]
    with open(f"{scratch}/credits/export.csv", "w", encoding="utf-8") as file:
        file.write("\n".join([header, "|".join(cells), "|".join(broken), "|".join(cells)]) + "\n")
    files = {"genre-80-1995-1999-1.json": [{"id_tmdb": 1, "imdb_id": "tt1", "budget": 10, "revenue": 40, "title": "Big "},
                                           {"id_tmdb": 2}],
             "genre-10752-1995-1999-1.json": [{"revenue": 5_000_000_000, "id_tmdb": 3, "spoken_languages": []}]}
    for name, records in files.items():
        with open(f"{scratch}/details/{name}", "w", encoding="utf-8") as file:
            json.dump(records, file)

    for _ in range(2):  # a second run gives the same lake
        report = film_lake.refresh_film_lake(spark, f"{scratch}/credits", f"{scratch}/details", f"{scratch}/lake")
        found = {(r.zone, r.table_name): r.rows for r in report.collect()}
        assert len(found) == 14
        assert found["trusted", "trusted_credits"] == 2 and found["trusted", "trusted_details"] == 3
        assert found["refined", "fact_film"] == found["refined", "dim_language"] == 1
        assert found["refined", "bridge_film_country"] == 0
    credits = {r.film_id: r for r in spark.table("trusted_credits").collect()}
    assert credits["tt1"].title == 'the "big" | job\n2' and credits["tt1"].character is None
    assert (credits["tt2"].release_year, credits["tt2"].rating) == (None, None)
    details = {r.id_tmdb: r for r in spark.table("trusted_details").collect()}
    assert [details[i].genre for i in (1, 2, 3)] == ["Crime", "Crime", "War"]
    assert details[3].revenue == 5_000_000_000 and details[3].source_file == "genre-10752-1995-1999-1.json"
    assert spark.table("refined_fact_film").first().roi == 3.0

    combined = film_lake.combine_details(spark, f"{scratch}/details")
    film_lake.export_combined_details(combined, f"{scratch}/export")
    back = spark.read.csv(f"{scratch}/export", sep="|", header=True, escape='"')
    assert back.columns == combined.columns and back.count() == 3
    assert {(r.id_tmdb, r.title, r.spoken_languages) for r in back.collect()} == {("1", "Big ", None), ("2", None, None), ("3", None, "[]")}
