"""Expected-result SQL (DuckDB dialect) for the questions about artists."""

from lakeforge.plans.films_sql import MODEL_CTES, TRUSTED_CREDITS_CTE

_IDS = "unnest(list_filter(list_transform(string_split(known_for, ','), lambda x: trim(x, ' ')), lambda x: x <> ''))"

ARTIST_KNOWN_TITLES_SQL = MODEL_CTES + f""", k AS (SELECT DISTINCT artist_name, {_IDS} AS known_film_id FROM tc
  WHERE artist_name IS NOT NULL AND known_for IS NOT NULL),
t AS (SELECT film_id, min(title) AS title FROM tc GROUP BY film_id)
SELECT k.artist_name, known_film_id, t.title,
  EXISTS (SELECT 1 FROM tc WHERE tc.artist_name = k.artist_name AND tc.film_id = k.known_film_id) AS credited,
  EXISTS (SELECT 1 FROM films WHERE films.film_id = k.known_film_id) AS in_model
FROM k LEFT JOIN t ON t.film_id = k.known_film_id"""

ARTIST_IDENTITIES_SQL = "WITH " + TRUSTED_CREDITS_CTE + f""",
r AS (SELECT row_number() OVER () AS id, * FROM tc WHERE artist_name IS NOT NULL),
y AS (SELECT artist_name, count(DISTINCT birth_year) AS persons, min(birth_year) AS one FROM r GROUP BY artist_name),
ids AS (SELECT id, artist_name, birth_year, {_IDS} AS k FROM r WHERE known_for IS NOT NULL),
m AS (SELECT a.id, min(b.birth_year) AS matched FROM ids a JOIN ids b ON a.artist_name = b.artist_name AND a.k = b.k
  WHERE a.birth_year IS NULL AND b.birth_year IS NOT NULL GROUP BY a.id HAVING count(DISTINCT b.birth_year) = 1),
p AS (SELECT r.* EXCLUDE (birth_year), coalesce(r.birth_year, CASE WHEN persons = 1 THEN one END, matched) AS birth_year
  FROM r JOIN y USING (artist_name) LEFT JOIN m USING (id))
SELECT artist_name, birth_year, max(death_year) AS death_year, count(*) AS credits, count(DISTINCT film_id) AS films
FROM p GROUP BY artist_name, birth_year"""

CAST_TRACK_RECORD_SQL = MODEL_CTES + """, c AS (SELECT DISTINCT film_id, artist_name, f.release_year, f.roi
  FROM tc JOIN films f USING (film_id) WHERE artist_name IS NOT NULL),
e AS (SELECT a.film_id, a.artist_name, avg(b.roi) AS record FROM c a LEFT JOIN c b
  ON a.artist_name = b.artist_name AND b.release_year < a.release_year GROUP BY a.film_id, a.artist_name)
SELECT f.film_id, f.release_year, count(e.artist_name) AS artists, count(e.record) AS proven_artists,
  avg(e.record) AS cast_roi, any_value(f.roi) AS roi
FROM films f LEFT JOIN e USING (film_id) GROUP BY f.film_id, f.release_year"""
