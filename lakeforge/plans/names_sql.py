"""Expected-result SQL (DuckDB dialect) for the name registry questions."""

NAME_REGISTRY_REPORT_SQL = "SELECT year, sex, count(*) AS rows FROM name_registry GROUP BY year, sex"
TOP_NAME_PER_SEX_SQL = """WITH s AS (SELECT sex, upper(name) AS name, year, sum(total)::BIGINT AS total
  FROM name_registry WHERE sex IN ('F', 'M') GROUP BY ALL)
SELECT sex, name, year, total FROM s
QUALIFY row_number() OVER (PARTITION BY sex ORDER BY total DESC, name, year) = 1"""
FIRST_YEARS_TOTALS_SQL = """SELECT year, sum(total)::BIGINT AS total FROM name_registry GROUP BY year
ORDER BY year LIMIT 10"""
TOP_NAMES_PER_DECADE_SQL = """WITH s AS (SELECT (floor(year / 10) * 10)::INTEGER AS decade, name,
  sum(total)::BIGINT AS total FROM name_registry WHERE year >= 1950 GROUP BY ALL)
SELECT decade, name, total, rank() OVER (PARTITION BY decade ORDER BY total DESC)::INTEGER AS rank FROM s
QUALIFY rank <= 3"""
RAREST_NAMES_OF_YEAR_SQL = """SELECT row_number() OVER (ORDER BY total, name COLLATE "C", sex COLLATE "C")::INTEGER
  AS position, name, sex, total FROM name_registry WHERE year = 1999
ORDER BY total, name COLLATE "C", sex COLLATE "C" LIMIT 15"""
