"""Edge cases of artist identities and of the plan of pages to fetch."""

from __future__ import annotations

from lakeforge.plans.artists import identities
from lakeforge.plans.extraction import pages_to_fetch

CREDITS = "film_id string, artist_name string, birth_year int, death_year int, known_for string"
PAGES = "run_id long, genre_code int, period_start int, page int, status int, total_pages int, payload string"


def test_undated_credits_join_the_one_person_they_share_a_title_with(spark):
    rows = [("f1", "A", 1950, None, "t1,t2"), ("f2", "A", 1980, 2020, "t2, t3"),
            ("f3", "A", None, None, " t1 ,,t9"), ("f4", "A", None, None, "t2"), ("f5", "A", None, None, None),
            ("f6", "B", None, None, None), ("f7", "C", 1900, None, None), ("f7", "C", None, 1970, "t1"), ("f8", None, 1, None, None)]
    found = {(r.artist_name, r.birth_year): (r.death_year, r.credits, r.films) for r in identities(spark.createDataFrame(rows, CREDITS)).collect()}
    assert found == {("A", 1950): (None, 2, 2), ("A", 1980): (2020, 1, 1), ("A", None): (None, 2, 2),
                     ("B", None): (None, 1, 1), ("C", 1900): (1970, 2, 1)}


def test_pages_without_a_good_answer_are_due(spark):
    good, empty = '{"results": [{"id": 1}]}', '{"results": []}'
    rows = [(1, 80, 1900, 1, 200, 6, good), (1, 80, 1900, 2, 500, None, None), (1, 80, 1900, 2, 200, 6, empty),
            (1, 80, 1900, 3, 200, 6, '{"results": [{"id": 1}'), (1, 80, 1900, 4, 200, 6, '{"results": 5}'), (1, 80, 1900, 5, 200, 6, "[]"),
            (1, 80, 1900, 501, 500, None, None), (2, 80, 1900, 9, 500, None, None), (3, 80, 1900, 1, 200, 0, empty),
            (4, 80, 1900, 1, 200, 900, good)]
    due = pages_to_fetch(spark.createDataFrame(rows, PAGES))
    found = {run: sorted(r.page for r in due.where(f"run_id = {run}").collect()) for run in range(1, 5)}
    assert found == {1: [3, 4, 5, 6], 2: [9], 3: [], 4: list(range(2, 501))}
