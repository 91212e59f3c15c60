"""Expected-result SQL (DuckDB dialect) for the shop database questions."""

SALES_PER_SELLER_SQL = """SELECT s.seller_id, s.seller_name, count(o.sale_id) AS sales FROM sellers s
LEFT JOIN store_orders o USING (seller_id) GROUP BY s.seller_id, s.seller_name"""
SELLERS_WITHOUT_SALES_SQL = """SELECT seller_id, seller_name FROM sellers
WHERE seller_id NOT IN (SELECT seller_id FROM store_orders)"""
BEST_SELLING_PRODUCT_IN_RANGE_SQL = """SELECT product_id, min(product_name), sum(quantity)::BIGINT AS quantity
FROM store_orders WHERE status = 'completed' AND sale_date BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
GROUP BY product_id ORDER BY quantity DESC, product_id LIMIT 1"""
SELLER_COMMISSION_SQL = """WITH t AS (SELECT seller_id, sum(quantity * unit_price) AS total FROM store_orders
  WHERE status = 'completed' GROUP BY seller_id)
SELECT t.seller_id, s.seller_name, t.total::DECIMAL(38,2),
  round(t.total * s.commission_pct / 100, 2)::DECIMAL(38,2) FROM t JOIN sellers s USING (seller_id)"""
TOP_SPENDING_CUSTOMER_SQL = """SELECT customer_id, min(customer_name), sum(quantity * unit_price)::DECIMAL(38,2)
  AS spend FROM store_orders GROUP BY customer_id ORDER BY spend DESC, customer_id LIMIT 1"""
LOWEST_SELLER_DEPENDENTS_SQL = """WITH t AS (SELECT seller_id, sum(quantity * unit_price) AS total
  FROM store_orders WHERE status = 'completed' GROUP BY seller_id),
c AS (SELECT * FROM t WHERE seller_id IN (SELECT seller_id FROM seller_dependents) ORDER BY total, seller_id LIMIT 1)
SELECT d.dependent_id, d.dependent_name, d.birth_date, c.seller_id, s.seller_name, c.total::DECIMAL(38,2)
FROM c JOIN seller_dependents d USING (seller_id) JOIN sellers s USING (seller_id)"""
LEAST_SOLD_PRODUCTS_BY_CHANNEL_SQL = """SELECT row_number() OVER (ORDER BY sum(quantity), product_id, channel)::INTEGER
  AS position, product_id, channel, min(product_name), sum(quantity)::BIGINT AS quantity FROM store_orders
WHERE status = 'completed' AND channel IN ('online', 'store') GROUP BY product_id, channel
ORDER BY quantity, product_id, channel LIMIT 10"""
MEAN_SPEND_PER_STATE_SQL = """SELECT state,
  ((((sum(quantity * unit_price) * 100)::HUGEINT * 2 + count(*)) // (2 * count(*)))::DECIMAL(38,2) / 100)::DECIMAL(38,2)
FROM store_orders WHERE status = 'completed' GROUP BY state"""
SOFT_DELETED_SALES_SQL = """SELECT sale_id, sale_date, seller_id, customer_id, status FROM store_orders
WHERE deleted = 1"""
MEAN_QUANTITY_STATE_PRODUCT_SQL = """SELECT state, product_id, min(product_name),
  ((((sum(quantity) * 10000)::HUGEINT * 2 + count(*)) // (2 * count(*)))::DECIMAL(38,4) / 10000)::DECIMAL(38,4)
FROM store_orders WHERE status = 'completed'
GROUP BY state, product_id"""
SALES_ENTITY_SPLIT_SQL = """SELECT 'customer' AS entity, customer_id AS entity_id,
  count(DISTINCT (customer_name, state, city)) AS variants FROM store_orders GROUP BY customer_id
  HAVING count(DISTINCT (customer_name, state, city)) > 1
UNION ALL SELECT 'product', product_id, count(DISTINCT product_name) FROM store_orders GROUP BY product_id
  HAVING count(DISTINCT product_name) > 1"""
TOP_EVEN_QUANTITIES_SQL = """SELECT coalesce(list(quantity ORDER BY quantity DESC), []::INTEGER[]) AS quantities, coalesce(sum(quantity), 0)::BIGINT
  AS total FROM (SELECT quantity FROM store_orders WHERE quantity % 2 = 0 ORDER BY quantity DESC LIMIT 5)"""
REPEAT_CUSTOMERS_TWO_YEARS_SQL = """SELECT customer_id FROM store_orders WHERE year(sale_date) = 2022
INTERSECT SELECT customer_id FROM store_orders WHERE year(sale_date) = 2023"""
