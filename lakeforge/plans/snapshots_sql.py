"""Expected-result SQL (DuckDB dialect) for the daily sales files."""

SALES_SNAPSHOT_SUMMARY_SQL = """WITH latest AS (SELECT DISTINCT * FROM sales_snapshots s
  WHERE landed_at = (SELECT max(landed_at) FROM sales_snapshots t
                     WHERE t.store_id = s.store_id AND t.snapshot_date = s.snapshot_date))
SELECT store_id, snapshot_date, count(*) AS lines, arg_min(sale_id, line_no) AS first_sale_id,
  arg_min(sale_date, line_no) AS first_sale_date, arg_max(sale_id, line_no) AS last_sale_id,
  arg_max(sale_date, line_no) AS last_sale_date, count(DISTINCT product) AS distinct_products,
  list(sale_id ORDER BY line_no)[1:9] AS preview
FROM latest GROUP BY store_id, snapshot_date"""

SALES_RESTATEMENTS_SQL = """WITH v AS (SELECT store_id, snapshot_date, sale_id, quantity * unit_price AS amount FROM sales_snapshots
  QUALIFY row_number() OVER (PARTITION BY store_id, snapshot_date, sale_id ORDER BY landed_at DESC NULLS LAST,
    line_no DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST) = 1),
p AS (SELECT *, lag(amount) OVER f AS earlier, row_number() OVER f = 1 AS is_new FROM v
  WINDOW f AS (PARTITION BY store_id, sale_id ORDER BY snapshot_date)),
q AS (SELECT *, NOT is_new AND amount IS DISTINCT FROM earlier AS revised FROM p),
t AS (SELECT store_id, snapshot_date, count(*) FILTER (is_new) AS new_sales, count(*) FILTER (revised) AS revised_sales,
  coalesce(sum(amount) FILTER (is_new OR revised), 0) AS credits, coalesce(sum(earlier) FILTER (revised), 0) AS debits
  FROM q GROUP BY ALL)
SELECT *, credits - debits AS balance FROM t"""

CURRENT_SALES_SQL = """SELECT store_id, sale_id, product, quantity, unit_price, sale_date, quantity * unit_price AS amount,
  snapshot_date AS last_snapshot, files FROM (SELECT *, row_number() OVER (PARTITION BY store_id, sale_id ORDER BY
    snapshot_date DESC NULLS LAST, landed_at DESC NULLS LAST, line_no DESC NULLS LAST, quantity DESC NULLS LAST,
    unit_price DESC NULLS LAST, product DESC NULLS LAST, sale_date DESC NULLS LAST) AS place FROM sales_snapshots)
JOIN (SELECT store_id AS a, sale_id AS b, count(DISTINCT snapshot_date) AS files FROM sales_snapshots GROUP BY ALL)
  ON store_id IS NOT DISTINCT FROM a AND sale_id IS NOT DISTINCT FROM b WHERE place = 1"""
