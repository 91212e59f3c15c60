"""Expected-result SQL (DuckDB dialect) for the extraction jobs."""

from lakeforge.plans.films_sql import TRUSTED_DETAILS_CTE

LISTING_ITEMS_CTE = """per_page AS (SELECT run_id, genre_code, period_start, page, bool_or(status = 200) AS ok,
  arg_min(payload, request_id) FILTER (WHERE status = 200) AS payload,
  arg_min(total_pages, request_id) FILTER (WHERE status = 200) AS total_pages
  FROM listing_pages GROUP BY ALL),
failed AS (SELECT run_id, genre_code, period_start, min(page) AS first_failed FROM per_page WHERE NOT ok GROUP BY ALL),
kept AS (SELECT p.* FROM per_page p LEFT JOIN failed f USING (run_id, genre_code, period_start)
  WHERE p.ok AND p.page <= 500 AND p.page <= p.total_pages AND (f.first_failed IS NULL OR p.page < f.first_failed)),
parsed AS (SELECT run_id, genre_code, period_start, page, TRY_CAST(json_extract(payload, '$.results') AS
  STRUCT(id BIGINT, title VARCHAR, release_date VARCHAR, genre_ids INTEGER[], popularity DOUBLE)[]) AS results
  FROM kept WHERE json_valid(payload)),
items AS (SELECT run_id, genre_code, period_start, page, (generate_subscripts(results, 1) - 1)::INTEGER AS position,
  unnest(results) AS r FROM parsed),
listed AS (SELECT run_id, genre_code, period_start, page, position, r.id AS id_tmdb, r.title AS title,
  TRY_CAST(r.release_date AS DATE) AS release_date, r.genre_ids AS genre_ids, r.popularity AS popularity
  FROM items)"""

LISTING_PAGE_ITEMS_SQL = "WITH " + LISTING_ITEMS_CTE + "\nSELECT * FROM listed"

DETAIL_LOOKUP_SQL = "WITH " + LISTING_ITEMS_CTE + """,
l AS (SELECT genre_code, id_tmdb, min(period_start) AS period_start FROM listed GROUP BY ALL),
d AS (SELECT id_tmdb, count(*) AS n, min(imdb_id) AS imdb_id FROM film_details GROUP BY id_tmdb)
SELECT l.genre_code, l.id_tmdb, l.period_start, coalesce(d.n, 0) AS detail_rows, coalesce(d.n, 0) > 0 AS has_details,
  d.imdb_id FROM l LEFT JOIN d USING (id_tmdb)"""

EXTRACTION_PERIOD_GRID_SQL = """WITH grid AS (SELECT g AS genre_code, p AS period_start FROM unnest([80, 10752]) t(g),
  range(1900, 2021, 5) r(p)),
c AS (SELECT TRY_CAST(regexp_extract(source_file, '^genre-([0-9]+)-', 1) AS INTEGER) AS genre_code,
  CASE WHEN year(release_date) BETWEEN 1900 AND 2024 THEN
    (1900 + 5 * floor((year(release_date) - 1900) / 5))::INTEGER END AS period_start,
  id_tmdb FROM film_details),
n AS (SELECT genre_code, period_start, count(DISTINCT id_tmdb) AS films FROM c
  WHERE genre_code IN (80, 10752) AND period_start IS NOT NULL GROUP BY ALL)
SELECT grid.genre_code::INTEGER AS genre_code, grid.period_start::INTEGER AS period_start,
  (grid.period_start + 4)::INTEGER AS period_end, coalesce(films, 0) AS films,
  ceil(coalesce(films, 0) / 20)::BIGINT AS pages, ceil(coalesce(films, 0) / 20) > 500 AS over_cap
FROM grid LEFT JOIN n USING (genre_code, period_start)"""

DETAILS_BATCHED_EXPORT_SQL = "WITH " + TRUSTED_DETAILS_CTE + """
SELECT id_tmdb, imdb_id, title, genre, (1900 + 5 * floor((year(release_date) - 1900) / 5))::INTEGER AS period_start
FROM td"""

RECORDS_PER_FILE_ROLLUP_SQL = """WITH g AS (SELECT CASE TRY_CAST(regexp_extract(source_file, 'genre-([^-]*)-', 1)
  AS BIGINT) WHEN 80 THEN 'Crime' WHEN 10752 THEN 'War' END AS genre, source_file FROM film_details)
SELECT genre, source_file, 0 AS level, count(*) AS records FROM g GROUP BY genre, source_file
UNION ALL SELECT genre, NULL, 1, count(*) FROM g GROUP BY genre
UNION ALL SELECT NULL, NULL, 3, count(*) FROM g"""

RAW_DETAILS_LANDING_SQL = """SELECT id_tmdb, title, release_date, overview, budget, revenue, imdb_id, source_file,
  landed_at, landed_at::DATE AS ingest_date FROM film_details"""

LISTING_COVERAGE_SQL = "WITH " + LISTING_ITEMS_CTE + """,
l AS (SELECT genre_code, id_tmdb, min(period_start) AS period_start FROM listed GROUP BY ALL),
d AS (SELECT DISTINCT id_tmdb FROM film_details)
SELECT genre_code, period_start, count(*) AS listed, count(d.id_tmdb) AS with_details,
  round(100.0 * count(d.id_tmdb) / count(*), 2) AS coverage_pct FROM l LEFT JOIN d USING (id_tmdb) GROUP BY ALL"""

EXTRACTION_RETRY_PLAN_SQL = "WITH " + LISTING_ITEMS_CTE + """,
top AS (SELECT run_id, genre_code, period_start, max(total_pages) AS total FROM listing_pages GROUP BY ALL),
due AS (SELECT run_id, genre_code, period_start, unnest(range(1, least(total, 500) + 1))::INTEGER AS page FROM top
  WHERE total IS NOT NULL UNION SELECT run_id, genre_code, period_start, page FROM listing_pages WHERE page <= 500),
good AS (SELECT run_id, genre_code, period_start, page FROM listing_pages WHERE status = 200
  AND CASE WHEN json_valid(payload) THEN json_type(payload, '$.results') = 'ARRAY' END)
SELECT 'page' AS kind, *, NULL::BIGINT AS id_tmdb FROM (SELECT * FROM due EXCEPT SELECT * FROM good)
UNION ALL SELECT DISTINCT 'film', NULL, genre_code, min(period_start), NULL, id_tmdb FROM listed
WHERE id_tmdb IS NULL OR id_tmdb NOT IN (SELECT id_tmdb FROM film_details WHERE id_tmdb IS NOT NULL) GROUP BY genre_code, id_tmdb"""
