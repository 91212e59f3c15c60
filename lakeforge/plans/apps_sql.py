"""Expected-result SQL (DuckDB dialect) for the app catalog jobs."""

_COLS = ["app", "category", "rating", "reviews", "size", "installs", "type", "price", "content_rating", "genres",
         "last_updated", "current_ver", "android_ver"]
_SHIFT = "(android_ver IS NULL AND category IS NOT NULL AND NOT regexp_full_match(category, '[A-Z_]+'))"


def _shifted(i: int, c: str) -> str:
    if c == "category":
        return f"CASE WHEN {_SHIFT} THEN NULL ELSE category END AS category"
    if i > 1:
        return f"CASE WHEN {_SHIFT} THEN {_COLS[i - 1]} ELSE {c} END AS {c}"
    return c


_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
_DBL = "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({c} AS DOUBLE) END"

CATALOG_CTE = ("fixed AS (SELECT row_no, " + ", ".join(_shifted(i, c) for i, c in enumerate(_COLS))
               + " FROM app_listings),\n"
               "uniq AS (SELECT " + ", ".join(_COLS) + ", min(row_no) AS row_no FROM fixed GROUP BY ALL),\n"
               "catalog AS (SELECT row_no, app, category, " + _DBL.format(c="rating") + " AS rating, coalesce("
               + _INT.format(c="translate(reviews, '$,+', '')") + ", 0) AS reviews, size, "
               + _INT.format(c="translate(installs, '$,+', '')") + " AS installs, type, "
               + _DBL.format(c="translate(price, '$', '')") + " AS price, content_rating, genres, last_updated, "
               "current_ver, android_ver FROM uniq),\n"
               "firsts AS (SELECT * FROM catalog QUALIFY row_number() OVER (PARTITION BY app ORDER BY row_no) = 1)")
WITH = "WITH " + CATALOG_CTE + "\n"

APP_CATALOG_CLEAN_SQL = WITH + "SELECT * FROM catalog"
INCOMPLETE_APP_ROWS_SQL = "SELECT row_no, app, category FROM app_listings WHERE android_ver IS NULL"
APP_TOP_INSTALLS_SQL = WITH + """SELECT row_number() OVER (ORDER BY installs DESC NULLS LAST, app, row_no)::INTEGER
  AS position, row_no, app, installs FROM catalog ORDER BY installs DESC NULLS LAST, app, row_no LIMIT 5"""
APP_CATEGORY_MIX_SQL = WITH + """SELECT category, count(*) AS lines,
  round(100.0 * count(*) / (SELECT count(*) FROM catalog WHERE category IS NOT NULL), 2) AS pct
FROM catalog WHERE category IS NOT NULL GROUP BY category"""
APP_DEAREST_SQL = WITH + "SELECT row_no, app, price FROM catalog WHERE price = (SELECT max(price) FROM catalog)"
APP_MOST_VERSIONS_SQL = WITH + """SELECT row_number() OVER (ORDER BY count(*) DESC, app)::INTEGER AS position, app,
  count(*) AS lines FROM catalog GROUP BY app ORDER BY lines DESC, app LIMIT 10"""
APP_TOP_REVIEWS_SQL = WITH + """SELECT row_number() OVER (ORDER BY reviews DESC, app)::INTEGER AS position, app,
  reviews FROM firsts ORDER BY reviews DESC, app LIMIT 10"""
APP_MATURE_COUNT_SQL = WITH + "SELECT count(*) FILTER (WHERE content_rating = 'Mature 17+') AS apps FROM firsts"
ABOVE_AVERAGE_APPS_SQL = WITH + "SELECT app, price FROM firsts WHERE price > (SELECT avg(price) FROM firsts)"
