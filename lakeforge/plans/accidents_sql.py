"""Expected-result SQL (DuckDB dialect) for the accident indicators."""

_WS = "[\\s\\p{Z}\\x0b\\x85]"


def _cell(c: str) -> str:
    t = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN {t} IN ('{{ñ class}}', '{{ñ Class}}') THEN NULL ELSE {t} END"


def _date(c: str) -> str:
    return f"TRY_CAST(try_strptime({_cell(c)}, '%d/%m/%Y') AS DATE)"


ACCIDENT_CTE = f"""clean AS (SELECT report_id, {_date('accident_date')} AS accident_date,
  {_date('birth_date')} AS birth_date, {_cell('occupation')} AS occupation, {_cell('sex')} AS sex
  FROM accident_reports),
aged AS (SELECT *, floor((accident_date - birth_date) / 365)::INTEGER AS age FROM clean),
age_share AS (SELECT age, round(100.0 * count(*) / (SELECT count(*) FROM aged), 2) AS age_share FROM aged
  WHERE age IS NOT NULL GROUP BY age),
occ_share AS (SELECT occupation, round(100.0 * count(*) / (SELECT count(*) FROM aged), 2) AS occupation_share
  FROM aged WHERE occupation IS NOT NULL GROUP BY occupation),
shared AS (SELECT a.*, s.age_share, o.occupation_share FROM aged a LEFT JOIN age_share s USING (age)
  LEFT JOIN occ_share o USING (occupation)),
valid AS (SELECT * FROM shared WHERE occupation IS NOT NULL AND occupation NOT IN ('', '0')
  AND age_share > (SELECT avg(age_share) FROM age_share)),
top AS (SELECT occupation FROM (SELECT DISTINCT occupation, occupation_share FROM valid)
  ORDER BY occupation_share DESC, occupation LIMIT 10),
kept AS (SELECT report_id, occupation, sex, age, age_share, occupation_share FROM valid
  WHERE occupation IN (SELECT occupation FROM top))"""
WITH = "WITH " + ACCIDENT_CTE + "\n"

ACCIDENT_INDICATORS_SQL = WITH + "SELECT * FROM kept"
ACCIDENT_SEX_SPLIT_SQL = WITH + """SELECT coalesce(sex, 'Not informed') AS s, count(*) AS reports,
  round(100.0 * count(*) / (SELECT count(*) FROM kept), 2) AS pct FROM kept GROUP BY s"""
ACCIDENT_AGE_STATS_SQL = WITH + """SELECT coalesce(sex, 'Not informed') AS s, occupation, count(*) AS reports,
  max(age), min(age), round(avg(age), 2) FROM kept GROUP BY s, occupation"""
