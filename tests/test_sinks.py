"""Round trips and reruns of the writers: what is written reads back exactly, and partition
overwrites leave untouched partitions in place."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tests.oracle import normalized_rows
from lakeforge.plans import extraction, films, names
from lakeforge.sources import sinks


def same(a, b):
    return normalized_rows(a.collect()) == normalized_rows(b.select(*a.columns).collect())


def test_batched_json_export_bounds_files_and_round_trips(spark, sf001, scratch):
    rows = extraction.details_batched_export(spark, sf001)
    path = os.path.join(scratch, "batched")
    extraction.write_batched_export(rows, path, size=100)
    for f in glob.glob(f"{path}/**/*.json", recursive=True):
        with open(f, encoding="utf-8") as fh:
            assert sum(1 for _ in fh) <= 100
    back = spark.read.schema("id_tmdb long, imdb_id string, title string, genre string, period_start int").json(path)
    assert same(rows, back)
    few = rows.limit(5)
    extraction.write_batched_export(few, path, size=100)  # a smaller rerun leaves nothing of the first
    assert spark.read.json(path).count() == few.count()


def test_split_by_source_rerun_keeps_other_datasets(spark, sf001, scratch):
    flat = films.flattened_details_export(spark, sf001)
    path = os.path.join(scratch, "flat")
    sinks.split_by_source_sink(flat, path, "source_file")
    files = sorted({r.source_file for r in flat.select("source_file").distinct().collect()})
    first = files[0]
    sinks.split_by_source_sink(flat.where(F.col("source_file") == first).limit(1), path, "source_file")
    back = spark.read.parquet(path)
    assert back.where(F.col("source_file") == first).count() == 1
    assert back.where(F.col("source_file") != first).count() == flat.where(F.col("source_file") != first).count()


def test_landing_replaces_only_reloaded_day(spark, sf001, scratch):
    raw_path = os.path.join(sf001, "film_details.parquet")
    root = os.path.join(scratch, "lake")
    path = extraction.land_details(spark, raw_path, root)
    landed = extraction.raw_details_landing(spark, sf001)
    assert same(landed, spark.read.parquet(path))
    raw = spark.read.parquet(raw_path)
    assert same(raw, spark.read.parquet(path))  # every column of the input lands
    day = landed.agg(F.min("ingest_date")).first()[0]
    one_day = landed.where(F.col("ingest_date") == day).limit(1)
    sinks.land_snapshot(one_day, root, "film_details", compression="gzip")
    back = spark.read.parquet(path)
    assert back.where(F.col("ingest_date") == day).count() == 1
    assert back.where(F.col("ingest_date") != day).count() == landed.where(F.col("ingest_date") != day).count()


def test_registry_export_rewrite_touches_only_its_partitions(spark, sf001, scratch):
    reg = spark.read.parquet(os.path.join(sf001, "name_registry.parquet"))
    path = os.path.join(scratch, "names")
    total = names.export_registry(reg, path)
    assert total == reg.count()
    year = reg.agg(F.min("year")).first()[0]
    part = reg.where((F.col("year") == year) & (F.col("sex") == "F")).limit(1)
    names.export_registry(part, path)
    back = spark.read.json(path)
    assert back.where((F.col("year") == year) & (F.col("sex") == "F")).count() == 1
    assert back.count() == reg.count() - reg.where((F.col("year") == year) & (F.col("sex") == "F")).count() + 1
    assert back.where(F.col("name") != F.upper("name")).count() == 0


def test_trusted_write_is_replaced_not_appended(spark, sf0001, scratch):
    paths = films.run_trusted_jobs(spark, sf0001, os.path.join(scratch, "trusted"))
    films.run_trusted_jobs(spark, sf0001, os.path.join(scratch, "trusted"))
    assert spark.read.parquet(paths["credits"]).count() == films.trusted_credits(spark, sf0001).count()


def test_galaxy_job_writes_a_new_run_and_registers_tables(spark, sf0001, scratch):
    paths = films.run_trusted_jobs(spark, sf0001, os.path.join(scratch, "trusted"))
    out = films.run_galaxy_job(spark, paths["credits"], paths["details"], os.path.join(scratch, "refined"))
    assert len(out) == 12
    fact = spark.table("refined_fact_film")
    assert fact.count() == films.galaxy_model(spark, sf0001).count()
    assert "decade" in fact.columns


def test_count_gate_stops_the_model(spark, sf0001, scratch):
    import pytest
    paths = films.run_trusted_jobs(spark, sf0001, os.path.join(scratch, "trusted"))
    with pytest.raises(films.CountGateFailed):
        films.run_galaxy_job(spark, paths["credits"], paths["details"], os.path.join(scratch, "refined"),
                             expected={"expected_rows": -1, "expected_films": -1}, register=False)
    assert not os.path.exists(os.path.join(scratch, "refined"))


def test_csv_and_text_reports(spark, sf001, scratch):
    from lakeforge.plans import books, box_office
    top = books.dearest_books(spark, sf001)
    books.export_csv(top, os.path.join(scratch, "dearest"))
    back = spark.read.csv(os.path.join(scratch, "dearest"), header=True)
    assert back.count() == top.count()
    report = box_office.actor_gross_report(spark, sf001)
    box_office.write_gross_report(report, os.path.join(scratch, "gross"))
    lines = [r.value for r in spark.read.text(os.path.join(scratch, "gross")).collect()]
    assert lines == [r.line for r in report.orderBy("position").collect()]
