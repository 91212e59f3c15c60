"""Expected-result SQL (DuckDB dialect) for the film jobs, over views named after the raw tables.

Each constant states in plain SQL what the matching Spark job returns; the tests run both and
compare.  They share the Trusted and model CTEs below.
"""

_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_DBL = "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({c} AS DOUBLE) END"


def _typed(c: str) -> str:
    blank = f"NULLIF({c}, '')"
    if c in ("genres", "character", "known_for"):
        return f"CASE WHEN {c} IN ('', 'N') THEN NULL ELSE {c} END AS {c}"
    if c in ("release_year", "runtime_minutes", "votes", "birth_year", "death_year"):
        return _INT.format(c=blank) + f" AS {c}"
    if c == "rating":
        return _DBL.format(c=blank) + f" AS {c}"
    return f"{blank} AS {c}"


_CREDIT_COLUMNS = ["film_id", "title", "original_title", "release_year", "runtime_minutes", "genres", "rating",
                   "votes", "artist_gender", "character", "artist_name", "birth_year", "death_year", "professions",
                   "known_for"]

TRUSTED_CREDITS_CTE = (
    "tc_typed AS (SELECT DISTINCT " + ", ".join(_typed(c) for c in _CREDIT_COLUMNS) + " FROM film_credits),\n"
    "tc AS (SELECT film_id, lower(trim(title, ' ')) AS title, lower(trim(original_title, ' ')) AS original_title, "
    "release_year, runtime_minutes, genres, rating, votes, artist_gender, character, artist_name, birth_year, "
    "death_year, professions, known_for FROM tc_typed WHERE genres IS NOT NULL AND (contains(genres, 'Crime') OR "
    "contains(genres, 'Guerra') OR contains(genres, 'War')))"
)

TRUSTED_DETAILS_CTE = """td AS (SELECT id_tmdb, lower(trim(NULLIF(title, ''), ' ')) AS title, release_date,
  NULLIF(overview, '') AS overview, NULLIF(poster_path, '') AS poster_path, NULLIF(backdrop_path, '') AS backdrop_path,
  NULLIF(budget, 0) AS budget, NULLIF(revenue, 0) AS revenue, vote_average, adult,
  belongs_to_collection.id AS collection_id, belongs_to_collection.name AS collection_name,
  lower(trim(NULLIF(homepage, ''), ' ')) AS homepage, NULLIF(imdb_id, '') AS imdb_id,
  NULLIF(original_language, '') AS original_language, popularity, NULLIF(status, '') AS status,
  NULLIF(tagline, '') AS tagline, video, NULLIF(source_file, '') AS source_file,
  CASE TRY_CAST(regexp_extract(source_file, 'genre-([^-]*)-', 1) AS BIGINT) WHEN 80 THEN 'Crime'
       WHEN 10752 THEN 'War' END AS genre,
  CASE WHEN len(production_companies) > 0 THEN production_companies END AS production_companies,
  CASE WHEN len(production_countries) > 0 THEN production_countries END AS production_countries,
  CASE WHEN len(spoken_languages) > 0 THEN spoken_languages END AS spoken_languages
FROM film_details)"""

_DETAIL_ATTRS = ["id_tmdb", "release_date", "budget", "revenue", "vote_average", "adult", "collection_id",
                 "collection_name", "original_language", "popularity", "overview", "poster_path", "backdrop_path",
                 "homepage", "status", "tagline", "video", "source_file", "production_companies",
                 "production_countries"]

FILMS_CTE = (
    "attrs AS (SELECT film_id, min(title) AS title, min(original_title) AS original_title, "
    "min(release_year) AS release_year, min(runtime_minutes) AS runtime_minutes, min(genres) AS genres, "
    "min(rating) AS rating, min(votes) AS votes FROM tc GROUP BY film_id),\n"
    "det AS (SELECT imdb_id, " + ", ".join(
        f"arg_min({c}, (source_file, id_tmdb)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _DETAIL_ATTRS)
    + " FROM td WHERE imdb_id IS NOT NULL GROUP BY imdb_id),\n"
    "films AS (SELECT a.*, " + ", ".join(f"d.{c}" for c in _DETAIL_ATTRS) + ",\n"
    "  CASE WHEN list_contains(string_split(replace(a.genres, ' ', ''), ','), 'Crime') AND "
    "list_contains(string_split(replace(a.genres, ' ', ''), ','), 'War') THEN 'crime&war' "
    "WHEN list_contains(string_split(replace(a.genres, ' ', ''), ','), 'Crime') THEN 'crime' "
    "WHEN list_contains(string_split(replace(a.genres, ' ', ''), ','), 'War') THEN 'war' END AS focus_class,\n"
    "  d.revenue - d.budget AS profit, (d.revenue - d.budget)::DOUBLE / d.budget AS roi,\n"
    "  (floor(a.release_year / 10) * 10)::INTEGER AS decade,\n"
    "  CASE WHEN a.runtime_minutes > 0 THEN (d.revenue - d.budget)::DOUBLE / a.runtime_minutes END "
    "AS profit_per_minute,\n"
    "  CASE WHEN a.runtime_minutes > 0 THEN a.votes::DOUBLE / a.runtime_minutes END AS votes_per_minute\n"
    "FROM attrs a JOIN det d ON a.film_id = d.imdb_id WHERE a.rating IS NOT NULL AND a.votes IS NOT NULL "
    "AND a.release_year IS NOT NULL AND d.budget IS NOT NULL AND d.revenue IS NOT NULL),\n"
    "genre_pairs AS (SELECT DISTINCT film_id, g AS genre FROM (SELECT film_id, "
    "unnest(string_split(replace(genres, ' ', ''), ',')) AS g FROM films) WHERE g NOT IN ('Crime', 'War', '')),\n"
    "country_pairs AS (SELECT DISTINCT film_id, c.name AS country_name FROM (SELECT film_id, "
    "unnest(production_countries) AS c FROM films) WHERE c.name IS NOT NULL),\n"
    "company_pairs AS (SELECT DISTINCT film_id, c.name AS company_name FROM (SELECT film_id, "
    "unnest(production_companies) AS c FROM films) WHERE c.name IS NOT NULL)"
)

MODEL_CTES = "WITH " + TRUSTED_CREDITS_CTE + ",\n" + TRUSTED_DETAILS_CTE + ",\n" + FILMS_CTE + "\n"

TRUSTED_CREDITS_SQL = "WITH " + TRUSTED_CREDITS_CTE + "\nSELECT * FROM tc"
TRUSTED_DETAILS_SQL = "WITH " + TRUSTED_DETAILS_CTE + "\nSELECT * FROM td"

FLATTENED_DETAILS_SQL = "WITH " + TRUSTED_DETAILS_CTE + """,
a AS (SELECT *, unnest(CASE WHEN production_companies IS NULL THEN [NULL] ELSE production_companies END) AS co FROM td),
b AS (SELECT *, unnest(CASE WHEN production_countries IS NULL THEN [NULL] ELSE production_countries END) AS cn FROM a),
c AS (SELECT *, unnest(CASE WHEN spoken_languages IS NULL THEN [NULL] ELSE spoken_languages END) AS lg FROM b)
SELECT id_tmdb, imdb_id, title, release_date, budget, revenue, genre, source_file, co.name AS company_name,
  co.id AS company_id, cn.iso_3166_1 AS country_iso, cn.name AS country_name, lg.iso_639_1 AS language_iso,
  lg.name AS language_name FROM c"""

EXPLODE_KEY_LOSS_SQL = "WITH " + TRUSTED_DETAILS_CTE + """
SELECT id_tmdb FROM td GROUP BY id_tmdb HAVING NOT bool_or(production_companies IS NOT NULL AND
  production_countries IS NOT NULL AND spoken_languages IS NOT NULL)"""

GALAXY_FACT_SQL = MODEL_CTES + """SELECT row_number() OVER (ORDER BY film_id) AS film_key, film_id, id_tmdb, title,
  original_title, release_year, release_date, runtime_minutes, rating, vote_average, votes, popularity, adult,
  focus_class, budget, revenue, profit, roi, decade, profit_per_minute, votes_per_minute, collection_id,
  collection_name, original_language FROM films"""

FILM_FACT_SQL = "SELECT * EXCLUDE (film_key) FROM (" + GALAXY_FACT_SQL + ")"

ARTIST_DIMENSION_SQL = "WITH " + TRUSTED_CREDITS_CTE + """,
a AS (SELECT artist_name,
  coalesce(string_agg(DISTINCT artist_gender, '|' ORDER BY artist_gender), '') AS genders,
  coalesce(string_agg(DISTINCT professions, '|' ORDER BY professions), '') AS professions,
  coalesce(string_agg(DISTINCT known_for, '|' ORDER BY known_for), '') AS known_for,
  min(birth_year) AS birth_year, max(death_year) AS death_year FROM tc WHERE artist_name IS NOT NULL
  GROUP BY artist_name)
SELECT row_number() OVER (ORDER BY artist_name) AS artist_key, * FROM a"""

FRANCHISE_DIMENSION_SQL = MODEL_CTES + """, f AS (SELECT collection_id, collection_name,
  count(DISTINCT film_id) AS films FROM films WHERE collection_id IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY collection_id NULLS FIRST, collection_name NULLS FIRST) AS franchise_key, *
FROM f"""

DETAILS_DIMENSION_SQL = MODEL_CTES + """, d AS (SELECT DISTINCT overview, poster_path, backdrop_path, homepage,
  status, tagline, video, source_file FROM films)
SELECT row_number() OVER (ORDER BY overview NULLS FIRST, poster_path NULLS FIRST, backdrop_path NULLS FIRST,
  homepage NULLS FIRST, status NULLS FIRST, tagline NULLS FIRST, video NULLS FIRST, source_file NULLS FIRST)
  AS details_key, * FROM d"""

GENRE_BRIDGE_SQL = MODEL_CTES + """SELECT film_id, genre, dense_rank() OVER (ORDER BY genre) AS genre_key
FROM genre_pairs"""

COUNTRY_BRIDGE_SQL = MODEL_CTES + """SELECT film_id, country_name,
  dense_rank() OVER (ORDER BY country_name) AS country_key FROM country_pairs"""

COMPANY_BRIDGE_SQL = MODEL_CTES + """SELECT film_id, company_name,
  dense_rank() OVER (ORDER BY company_name) AS company_key FROM company_pairs"""

ARTIST_BRIDGE_SQL = MODEL_CTES + """, keys AS (SELECT artist_name,
  row_number() OVER (ORDER BY artist_name) AS artist_key FROM (SELECT DISTINCT artist_name FROM tc
  WHERE artist_name IS NOT NULL))
SELECT DISTINCT tc.film_id, tc.artist_name, keys.artist_key FROM tc JOIN keys USING (artist_name)
WHERE tc.film_id IN (SELECT film_id FROM films)"""

MODEL_COUNT_GATE_SQL = "WITH " + TRUSTED_CREDITS_CTE + ",\n" + TRUSTED_DETAILS_CTE + """,
j AS (SELECT tc.film_id FROM tc JOIN td ON tc.film_id = td.imdb_id WHERE tc.rating IS NOT NULL
  AND tc.votes IS NOT NULL AND tc.release_year IS NOT NULL AND td.budget IS NOT NULL AND td.revenue IS NOT NULL)
SELECT 6279::BIGINT AS expected_rows, count(*)::BIGINT AS actual_rows, 1556::BIGINT AS expected_films,
  count(DISTINCT film_id)::BIGINT AS actual_films,
  count(*) = 6279 AND count(DISTINCT film_id) = 1556 AS passed FROM j"""

TOP_VOTED_TITLES_SQL = MODEL_CTES + """SELECT row_number() OVER (ORDER BY votes DESC, film_id)::INTEGER AS position,
  film_id, title, votes, rating FROM films ORDER BY votes DESC, film_id LIMIT 20"""

TOP_RATED_TITLES_SQL = MODEL_CTES + """SELECT row_number() OVER (ORDER BY rating DESC, votes DESC, film_id)::INTEGER
  AS position, film_id, title, rating, votes FROM films ORDER BY rating DESC, votes DESC, film_id LIMIT 20"""

RECURRING_ARTISTS_SQL = MODEL_CTES + """, top AS (SELECT film_id FROM films ORDER BY votes DESC, film_id LIMIT 20),
c AS (SELECT artist_name, count(DISTINCT film_id) AS films FROM tc WHERE artist_name IS NOT NULL
  AND film_id IN (SELECT film_id FROM top) GROUP BY artist_name HAVING count(DISTINCT film_id) >= 2)
SELECT c.artist_name, c.films, max(tc.death_year) IS NULL AS alive FROM c JOIN tc USING (artist_name)
GROUP BY c.artist_name, c.films"""

PROFITABLE_TOP_TITLES_SQL = MODEL_CTES + """, top AS (SELECT * FROM films ORDER BY votes DESC, film_id LIMIT 20)
SELECT row_number() OVER (ORDER BY profit DESC, film_id)::INTEGER AS position, film_id, title, budget, revenue,
  profit FROM top WHERE revenue >= budget"""

_MEASURES = ["budget", "revenue", "profit", "roi", "rating", "vote_average", "votes", "popularity",
             "runtime_minutes"]
FACT_PROFILE_SQL = MODEL_CTES + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, {m}::DOUBLE AS v FROM films" for m in _MEASURES) + """)
SELECT measure, count(v) AS n, count(*) - count(v) AS nulls, avg(v) AS mean, stddev_samp(v) AS stddev,
  min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS max FROM long GROUP BY measure"""

RATING_OUTLIERS_SQL = MODEL_CTES + """, q AS (SELECT quantile_cont(rating, 0.25) AS q1,
  quantile_cont(rating, 0.75) AS q3 FROM films WHERE rating IS NOT NULL)
SELECT film_id, title, rating FROM films, q WHERE rating < q1 - 1.5 * (q3 - q1)"""

STAR_FANOUT_AUDIT_SQL = MODEL_CTES + """, credit_rows AS (SELECT film_id, count(*) AS n FROM tc GROUP BY film_id),
m AS (SELECT f.revenue, coalesce(c.n, 0) * greatest(1, coalesce(len(f.production_companies), 0))
  * greatest(1, coalesce(len(f.production_countries), 0)) AS m FROM films f LEFT JOIN credit_rows c USING (film_id))
SELECT count(*) AS films, sum(m)::BIGINT AS star_rows, sum(revenue)::DECIMAL(38,0) AS revenue_true,
  sum(m::DECIMAL(38,0) * revenue)::DECIMAL(38,0) AS revenue_inflated,
  sum(m::DECIMAL(38,0) * revenue)::DOUBLE / NULLIF(sum(revenue), 0)::DOUBLE AS inflation FROM m"""

OVERVIEW_WORD_COUNT_SQL = """SELECT w AS word, count(*) AS n FROM (SELECT unnest(regexp_split_to_array(overview,
  '[\\s\\p{Z}\\x0b\\x85]+')) AS w FROM film_details WHERE overview IS NOT NULL) WHERE w <> ''
GROUP BY w"""

TITLE_FINGERPRINTS_SQL = """SELECT id_tmdb, source_file, sha1(min(title)) AS title_sha1 FROM film_details
GROUP BY id_tmdb, source_file"""

ARTIST_TOP_THREE_RATINGS_SQL = "WITH " + TRUSTED_CREDITS_CTE + """,
fr AS (SELECT film_id, min(rating) AS rating FROM tc GROUP BY film_id),
pf AS (SELECT DISTINCT tc.artist_name, tc.film_id, fr.rating FROM tc JOIN fr ON tc.film_id IS NOT DISTINCT FROM fr.film_id
  WHERE tc.artist_name IS NOT NULL AND tc.rating IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_name ORDER BY rating DESC, film_id) AS rn FROM pf)
SELECT artist_name, list(rating ORDER BY rating DESC) AS top_ratings, sum(rating) / 3 AS score FROM r
WHERE rn <= 3 GROUP BY artist_name"""

ROI_BY_GENRE_SQL = MODEL_CTES + """SELECT genre, count(DISTINCT film_id) AS films, median(budget)::DOUBLE
  AS median_budget, median(profit)::DOUBLE AS median_profit, median(roi) AS median_roi
FROM films JOIN genre_pairs USING (film_id) GROUP BY genre"""

REVENUE_BY_GENRE_PAIR_SQL = MODEL_CTES + """SELECT focus_class, genre, count(DISTINCT film_id) AS films,
  median(revenue)::DOUBLE AS median_revenue FROM films JOIN genre_pairs USING (film_id) GROUP BY focus_class, genre"""

ROI_BY_BUDGET_BAND_SQL = MODEL_CTES + """SELECT CASE WHEN budget < 20000000 THEN 'low'
  WHEN budget <= 60000000 THEN 'mid' ELSE 'high' END AS band, count(*) AS films, median(roi) AS median_roi
FROM films GROUP BY band"""

POPULARITY_RATING_CORRELATION_SQL = MODEL_CTES + """SELECT focus_class, count(*) AS films,
  CASE WHEN stddev_samp(popularity) > 0 AND stddev_samp(rating) > 0
       THEN covar_samp(popularity, rating) / (stddev_samp(popularity) * stddev_samp(rating)) END AS correlation
FROM films WHERE popularity IS NOT NULL AND rating IS NOT NULL GROUP BY focus_class"""

RECEPTION_BY_GENRE_SQL = MODEL_CTES + """SELECT focus_class, genre, count(DISTINCT film_id) AS films,
  median(rating)::DOUBLE AS median_rating, median(vote_average)::DOUBLE AS median_vote_average,
  median(votes)::DOUBLE AS median_votes, median(popularity)::DOUBLE AS median_popularity
FROM films JOIN genre_pairs USING (film_id) GROUP BY focus_class, genre"""

FRANCHISE_VS_STANDALONE_SQL = MODEL_CTES + """SELECT collection_id IS NOT NULL AS in_franchise, count(*) AS films,
  median(revenue)::DOUBLE AS median_revenue, median(profit)::DOUBLE AS median_profit, median(roi) AS median_roi
FROM films GROUP BY in_franchise"""

FRANCHISE_RELEASE_GAPS_SQL = MODEL_CTES + """, g AS (SELECT *, lag(release_date) OVER (PARTITION BY collection_id
  ORDER BY release_date, film_id) AS prev FROM films WHERE collection_id IS NOT NULL AND release_date IS NOT NULL)
SELECT CASE WHEN floor((release_date - prev) / 365) < 4 THEN 'under_4' ELSE '4_or_more' END AS gap_band,
  count(*) AS films, median(roi) AS median_roi, median(rating)::DOUBLE AS median_rating
FROM g WHERE prev IS NOT NULL GROUP BY gap_band"""

PERIOD_TRENDS_SQL = MODEL_CTES + """, d AS (SELECT decade, count(*) AS films, avg(budget) AS mean_budget,
  avg(revenue) AS mean_revenue, avg(profit) AS mean_profit FROM films GROUP BY decade)
SELECT *, rank() OVER (ORDER BY mean_profit DESC)::INTEGER AS profit_rank FROM d"""

COUNTRY_PERFORMANCE_SQL = MODEL_CTES + """SELECT country_name, focus_class, count(DISTINCT film_id) AS films,
  median(roi) AS median_roi, median(revenue)::DOUBLE AS median_revenue, median(rating)::DOUBLE AS median_rating
FROM films JOIN country_pairs USING (film_id) GROUP BY country_name, focus_class"""

GENRE_DECADE_MATRIX_SQL = MODEL_CTES + """SELECT genre, decade, count(DISTINCT film_id) AS films,
  median(roi) AS median_roi FROM films JOIN genre_pairs USING (film_id) GROUP BY genre, decade"""

FRANCHISE_TIMELINE_SQL = MODEL_CTES + """SELECT collection_id, min(collection_name), count(*) AS films,
  min(release_date), max(release_date), sum(revenue)::DECIMAL(38,0) FROM films WHERE collection_id IS NOT NULL
GROUP BY collection_id"""

LANGUAGE_PERFORMANCE_SQL = MODEL_CTES + """SELECT original_language, focus_class, count(*) AS films,
  median(roi) AS median_roi, median(rating)::DOUBLE AS median_rating FROM films GROUP BY original_language, focus_class"""

ARTIST_CAREER_SPAN_SQL = MODEL_CTES + """SELECT artist_name, min(f.release_year) AS first_year, max(f.release_year) AS last_year,
  count(DISTINCT film_id) AS films FROM films f JOIN (SELECT film_id, artist_name FROM tc WHERE artist_name IS NOT NULL) USING (film_id)
GROUP BY artist_name"""

NICHE_FILMS_SQL = MODEL_CTES + """SELECT film_id, any_value(title) AS title, any_value(release_year) AS release_year,
  list(genre ORDER BY genre) AS matched_genres, any_value(popularity) AS popularity, any_value(budget) AS budget,
  any_value(revenue) AS revenue, any_value(roi) AS roi
FROM films JOIN genre_pairs USING (film_id)
WHERE genre IN ('Sci-Fi', 'History') AND focus_class IN ('crime', 'crime&war') GROUP BY film_id"""

SIMILAR_TITLES_SQL = MODEL_CTES + """, s AS (SELECT a.film_id, b.film_id AS similar_film_id, count(*)::INTEGER AS shared_genres
  FROM genre_pairs a JOIN genre_pairs b ON a.genre = b.genre AND a.film_id <> b.film_id GROUP BY ALL),
r AS (SELECT s.film_id, row_number() OVER (PARTITION BY s.film_id ORDER BY shared_genres DESC, votes DESC, similar_film_id)::INTEGER
  AS position, similar_film_id, shared_genres FROM s JOIN films f ON f.film_id = similar_film_id)
SELECT * FROM r WHERE position <= 5"""

_REPORT_PARTS = [
    ("roi_by_genre", ROI_BY_GENRE_SQL, ["genre"]),
    ("revenue_by_genre_pair", REVENUE_BY_GENRE_PAIR_SQL, ["focus_class", "genre"]),
    ("roi_by_budget_band", ROI_BY_BUDGET_BAND_SQL, ["band"]),
    ("popularity_rating_correlation", POPULARITY_RATING_CORRELATION_SQL, ["focus_class"]),
    ("reception_by_genre", RECEPTION_BY_GENRE_SQL, ["focus_class", "genre"]),
    ("franchise_vs_standalone", FRANCHISE_VS_STANDALONE_SQL, ["in_franchise"]),
    ("franchise_release_gaps", FRANCHISE_RELEASE_GAPS_SQL, ["gap_band"]),
    ("period_trends", PERIOD_TRENDS_SQL, ["decade"]),
    ("country_performance", COUNTRY_PERFORMANCE_SQL, ["country_name", "focus_class"]),
]
EXECUTIVE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS question, {keys[0]}::VARCHAR AS group_1, {keys[1] if len(keys) > 1 else 'NULL'}::VARCHAR AS group_2, "
    f"measure, value FROM (SELECT {', '.join(keys)}, COLUMNS(* EXCLUDE ({', '.join(keys)}))::DOUBLE FROM ({sql})) "
    f"UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE ({', '.join(keys)}))))"
    for name, sql, keys in _REPORT_PARTS)

MODEL_EXCLUSIONS_SQL = MODEL_CTES + """,
ids AS (SELECT film_id FROM film_credits WHERE film_id <> '' UNION SELECT imdb_id FROM td WHERE imdb_id IS NOT NULL),
c AS (SELECT film_id, bool_or(rating IS NOT NULL) AS rating, bool_or(votes IS NOT NULL) AS votes,
  bool_or(release_year IS NOT NULL) AS release_year FROM tc GROUP BY film_id),
d AS (SELECT imdb_id AS film_id, min(id_tmdb) AS id_tmdb, count(budget) AS budgets, count(revenue) AS revenues FROM td
  WHERE imdb_id IS NOT NULL GROUP BY imdb_id),
n AS (SELECT id_tmdb, count(budget) AS budgets, count(revenue) AS revenues FROM td WHERE id_tmdb IS NOT NULL
  GROUP BY id_tmdb HAVING count(imdb_id) = 0)
SELECT i.film_id, d.id_tmdb, list_filter([
  CASE WHEN i.film_id NOT IN (SELECT film_id FROM film_credits WHERE film_id IS NOT NULL) THEN 'no_credits'
       WHEN c.film_id IS NULL THEN 'other_genre' END,
  CASE WHEN d.film_id IS NULL THEN 'no_details' END, CASE WHEN NOT c.rating THEN 'no_rating' END,
  CASE WHEN NOT c.votes THEN 'no_votes' END, CASE WHEN NOT c.release_year THEN 'no_release_year' END,
  CASE WHEN d.budgets = 0 THEN 'no_budget' END, CASE WHEN d.revenues = 0 THEN 'no_revenue' END], lambda x: x IS NOT NULL) AS reasons
FROM ids i LEFT JOIN c USING (film_id) LEFT JOIN d USING (film_id) WHERE i.film_id NOT IN (SELECT film_id FROM films)
UNION ALL SELECT NULL, id_tmdb, list_filter(['no_imdb_id', 'no_credits', CASE WHEN budgets = 0 THEN 'no_budget' END,
  CASE WHEN revenues = 0 THEN 'no_revenue' END], lambda x: x IS NOT NULL) FROM n"""
