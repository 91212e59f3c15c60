"""Physical-plan checks: no Python evaluation, no single-partition window over the data, and
column pruning at the scans."""

from __future__ import annotations

import inspect
import re

import pytest

from lakeforge.plans import apps, books, box_office, extraction, film_reports, films, names, snapshots, store

QUERIES = [films.trusted_credits, films.galaxy_model, films.genre_bridge, films.artist_dimension,
           film_reports.revenue_by_genre_pair, film_reports.fact_profile, film_reports.franchise_release_gaps,
           extraction.listing_page_items, extraction.extraction_period_grid, snapshots.sales_snapshot_summary,
           apps.app_catalog_clean, books.largest_publishers, box_office.actor_gross_report,
           names.top_names_per_decade, names.top_name_per_sex, store.mean_spend_per_state]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, sf0001, query):
    plan = plan_text(query(spark, sf0001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


ALL_QUERIES = [f for m in (apps, books, box_office, extraction, film_reports, films, names, snapshots, store)
               for n, f in vars(m).items()
               if inspect.isfunction(f) and f.__module__ == m.__name__ and not n.startswith("_")
               and f.__code__.co_varnames[:2] == ("spark", "root") and n not in {"generated_people", "cohort_census", "catalog_report", "box_office_report"}]
# Windows that may read one partition: they see a top-k/limit result, the per-partition offset
# table of the key numbering, or the one-row-per-decade trend table.
BOUNDED_WINDOW_MARKS = ("TakeOrderedAndProject", "GlobalLimit", "_cnt", "mean_profit")


@pytest.mark.parametrize("query", ALL_QUERIES, ids=[q.__name__ for q in ALL_QUERIES])
def test_single_partition_windows_only_over_bounded_inputs(spark, sf0001, query):
    lines = plan_text(query(spark, sf0001)).split("\n")
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        subtree = []
        for nxt in lines[i + 1:]:
            if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                break
            subtree.append(nxt)
        child_exchange = next((x for x in subtree if "Exchange" in x), "")
        if "SinglePartition" in child_exchange:
            text = line + "\n".join(subtree)
            assert any(mark in text for mark in BOUNDED_WINDOW_MARKS), line


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = books.books_after_2014(spark, sf0001)
    plan = plan_text(df)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(x.split(":")[0] for x in schema.split(",")) == {"book_id", "title", "published"}
    assert "PushedFilters: [IsNotNull(published), GreaterThanOrEqual(published" in plan


def test_top_k_is_bounded(spark, sf0001):
    plan = plan_text(film_reports.top_voted_titles(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_partition_count_does_not_change_results(spark, sf0001):
    from tests.oracle import normalized_rows
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = normalized_rows(film_reports.revenue_by_genre_pair(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = normalized_rows(film_reports.revenue_by_genre_pair(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@pytest.mark.parametrize("query", [films.artist_top_three_ratings, names.top_names_per_decade,
                                   snapshots.sales_snapshot_summary], ids=lambda q: q.__name__)
def test_top_n_per_group_is_limited_before_the_shuffle(spark, sf0001, query):
    plan = plan_text(query(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2  # a partial limit before the exchange and a final one


def test_dense_keys_do_not_reshuffle_the_rows(spark, sf0001):
    from lakeforge.operators.keys import surrogate_keys
    df = spark.read.parquet(f"{sf0001}/orders.parquet").select("o_orderkey", "o_totalprice")
    plan = plan_text(surrogate_keys(df, ["o_orderkey"], "k"))
    row_side = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in row_side


def test_exact_medians_keep_values_in_place_without_planner_broadcasts(spark, sf0001):
    """The small table of brackets is counted and broadcast, so no value is shuffled on a hot group."""
    from pyspark.sql import functions as F
    from lakeforge.operators.joins import join_measured
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        values = spark.range(1000).withColumn("g", F.col("id") % 2)
        brackets = values.groupBy(F.col("g").alias("b")).agg(F.min("id").alias("lo")).checkpoint()
        plan = plan_text(join_measured(values, brackets, values["g"].eqNullSafe(brackets["b"])))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
