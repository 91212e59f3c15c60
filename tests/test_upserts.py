"""Streaming jobs that keep keyed tables current: any cut into runs, reruns, late and repeated files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lakeforge.plans import details_history
from lakeforge.plans.films import CREDITS_RAW_SCHEMA, DETAILS_RAW_SCHEMA, FilmModel, clean_credits, clean_details
from lakeforge.plans.films import FACT_COLUMNS
from lakeforge.plans.snapshots import SNAPSHOT_SCHEMA
from lakeforge.streaming import upserts


def day(n: int) -> dt.date:
    return dt.date(2024, 10, n)


def sale(store, file_day, line, sale_id, product, quantity, landed):
    return (store, day(file_day), line, sale_id, product, quantity, Decimal("2.50"), f"{file_day:02}/10/2024", dt.datetime(2024, 10, landed))


def land(spark, inbox, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)


def test_sales_take_the_newest_file_whenever_it_lands(spark, scratch):
    drops = [[sale(1, 3, 1, 7, "new", 3, 3), sale(1, 3, 2, 8, "once", 1, 3)],
             [sale(1, 2, 1, 7, "old", 1, 4), sale(None, 2, 1, 7, "no store", 1, 4)],
             [sale(1, 3, 1, 7, "new", 3, 5), sale(None, 4, 1, 7, "no store", 2, 5)]]
    for rows in drops:
        land(spark, f"{scratch}/inbox", rows, SNAPSHOT_SCHEMA)
        for _ in range(2):  # the second run has nothing new
            upserts.merge_sales(spark, f"{scratch}/inbox", f"{scratch}/sales", f"{scratch}/progress")
    found = {(r.store_id, r.sale_id): (r.product, r.amount, r.last_snapshot, r.files)
             for r in upserts.read_sales(spark, f"{scratch}/sales").collect()}
    assert found == {(1, 7): ("new", Decimal("7.50"), day(3), 2), (1, 8): ("once", Decimal("2.50"), day(3), 1),
                     (None, 7): ("no store", Decimal("5.00"), day(4), 2)}


def test_a_batch_that_runs_again_replaces_only_its_own_rows(spark, scratch):
    table = upserts.KeyedTable(spark, f"{scratch}/t", ["id"], spark.createDataFrame([], "id long, v string").schema)
    assert table.current().count() == 0
    table.put(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), 0)
    for value in ("half written", "c"):
        table.put(spark.createDataFrame([(2, value)], "id long, v string"), 1)
        assert {r.id: r.v for r in table.current(1).collect()} == {1: "a", 2: "b"}
    assert {r.id: r.v for r in table.current().collect()} == {1: "a", 2: "c"}


def detail(spark_names, **values):
    return tuple(values.get(c) for c in spark_names)


def test_model_refresh_equals_a_full_rebuild(spark, scratch):
    names = DETAILS_RAW_SCHEMA.names
    credit = {"title": "A", "release_year": "2001", "genres": "War", "rating": "7.5", "votes": "10", "artist_name": "P"}
    raw = spark.createDataFrame([tuple({**credit, "film_id": f"tt{i}"}.get(c) for c in CREDITS_RAW_SCHEMA.names) for i in range(3)],
                                CREDITS_RAW_SCHEMA)
    credits = clean_credits(raw)
    drops = [[detail(names, id_tmdb=1, imdb_id="tt1", budget=5, source_file="genre-80-b.json"),
              detail(names, id_tmdb=2, imdb_id="tt2", budget=5, revenue=9, source_file="genre-80-b.json")],
             [detail(names, id_tmdb=1, imdb_id="tt1", budget=4, revenue=8, source_file="genre-80-a.json")],
             [detail(names, id_tmdb=2, imdb_id="tt2", budget=5, revenue=9, source_file="genre-80-b.json")]]
    for rows in drops:
        land(spark, f"{scratch}/inbox", rows, DETAILS_RAW_SCHEMA)
        upserts.refresh_model(spark, credits, f"{scratch}/inbox", f"{scratch}/details", f"{scratch}/fact", f"{scratch}/progress")
    whole = clean_details(spark.createDataFrame([r for rows in drops for r in rows], DETAILS_RAW_SCHEMA))
    expected = FilmModel(credits, whole, materialize=False).films.select(*FACT_COLUMNS).orderBy("film_id").collect()
    found = upserts.read_fact(spark, credits, f"{scratch}/fact").orderBy("film_id").collect()
    assert [r.film_id for r in found] == ["tt1", "tt2"] and found == expected


def test_details_history_closes_changed_versions(spark, scratch):
    def state(film, hour, title, file="genre-80-a.json"):
        return detail(DETAILS_RAW_SCHEMA.names, id_tmdb=film, title=title, source_file=file, landed_at=dt.datetime(2024, 1, 1, hour))

    drops = [[state(1, 1, "x"), state(1, 1, "other file", "genre-80-b.json"), state(2, 1, None)],
             [state(1, 2, "x"), state(1, 3, "y")], [state(1, 4, "x"), state(2, 4, None)]]
    for rows in [*drops, drops[-1]]:  # the last load arrives twice
        land(spark, f"{scratch}/inbox", rows, DETAILS_RAW_SCHEMA)
        upserts.load_history(spark, f"{scratch}/inbox", f"{scratch}/history", f"{scratch}/progress")
    history = upserts.read_history(spark, f"{scratch}/history")
    found = [(r.id_tmdb, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.title) for r in history.orderBy("id_tmdb", "valid_from").collect()]
    assert found == [(1, 1, 3, "x"), (1, 3, 4, "y"), (1, 4, None, "x"), (2, 1, None, None)]
    assert {r.title for r in details_history.as_of(history, "2024-01-01 03:30:00").where("id_tmdb = 1").collect()} == {"y"}
