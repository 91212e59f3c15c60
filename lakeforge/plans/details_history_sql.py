"""Expected-result SQL (DuckDB dialect) for the history of film details."""

DETAILS_HISTORY_SQL = """WITH s AS (SELECT id_tmdb, landed_at, lower(trim(NULLIF(title, ''), ' ')) AS title, release_date,
  NULLIF(status, '') AS status, NULLIF(budget, 0) AS budget, NULLIF(revenue, 0) AS revenue, vote_average, popularity
  FROM film_details QUALIFY row_number() OVER (PARTITION BY id_tmdb, landed_at ORDER BY NULLIF(source_file, '') NULLS LAST) = 1),
c AS (SELECT * FROM s WINDOW f AS (PARTITION BY id_tmdb ORDER BY landed_at) QUALIFY row_number() OVER f = 1 OR (title, release_date, status, budget, revenue, vote_average, popularity)
  IS DISTINCT FROM lag((title, release_date, status, budget, revenue, vote_average, popularity)) OVER f)
SELECT id_tmdb, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY id_tmdb ORDER BY landed_at) AS valid_to,
  title, release_date, status, budget, revenue, vote_average, popularity FROM c"""
