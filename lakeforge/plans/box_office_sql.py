"""Expected-result SQL (DuckDB dialect) for the box-office jobs."""

_TRIM = "regexp_replace({x}, '^[\\s\\p{{Z}}\\x0b\\x85]+|[\\s\\p{{Z}}\\x0b\\x85]+$', '', 'g')"
_CELL = _TRIM.format(x="regexp_replace(" + _TRIM.format(x="c") + ", '^\"(.*)\"$', '\\1')")
_DBL = "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({c} AS DOUBLE) END"
_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"

# Cells split on commas outside quotes: a cell-by-cell scan rewrites each separator to a control character.
PARSED_CTE = """cells AS (SELECT file_name, line_no, line,
  list_transform(string_split(regexp_replace(line, '("[^"]*"|[^",]*),', '\\1' || chr(1), 'g'), chr(1)),
                 lambda c: """ + _CELL + """) AS c FROM actor_lines WHERE line_no > 1),
rows AS (SELECT file_name, line_no, c[1] AS actor, """ + _DBL.format(c="c[2]") + " AS total_gross, " \
    + _INT.format(c="c[3]") + " AS movies, " + _DBL.format(c="c[4]") + " AS average, c[5] AS top_movie, " \
    + _DBL.format(c="c[6]") + " AS top_gross FROM cells WHERE len(c) = 6)"
WITH = "WITH " + PARSED_CTE + "\n"

ACTOR_LINES_QUARANTINE_SQL = WITH + "SELECT * FROM rows"
MOST_PROLIFIC_ACTORS_SQL = WITH + """SELECT file_name, line_no, actor, movies FROM rows
WHERE movies = (SELECT max(movies) FROM rows)"""
MEAN_TOP_GROSS_SQL = WITH + "SELECT count(*) AS rows, round(avg(top_gross), 2) FROM rows WHERE top_gross IS NOT NULL"
BEST_AVERAGE_ACTOR_SQL = WITH + """SELECT file_name, line_no, actor, average FROM rows
WHERE average = (SELECT max(average) FROM rows)"""
TOP_FILM_FREQUENCY_SQL = WITH + """SELECT top_movie, count(*) AS appearances FROM rows WHERE top_movie IS NOT NULL
GROUP BY top_movie"""
ACTOR_GROSS_REPORT_SQL = WITH + """SELECT row_number() OVER (ORDER BY total_gross DESC, actor, file_name, line_no)
  AS position, actor, total_gross, actor || ' - ' || printf('%.2f', total_gross) AS line FROM rows
WHERE total_gross IS NOT NULL"""
