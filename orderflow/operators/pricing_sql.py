"""Plain SQL statements of the pricing queries, for checking them.

Each constant is a standalone DuckDB query over the input tables registered
as views under their own names (feed_lines, product_master, ...).  They
restate what the Spark operators compute in the most direct form, without
any concern for scale.
"""

# The new catalogue rows: one per staging SKU the stored catalogue lacks.
NEW_PRODUCTS = """
SELECT (SELECT coalesce(max(product_id), 0) FROM product_master)
         + row_number() OVER (ORDER BY sku) AS product_id,
       product_name, sku, CAST(price AS DECIMAL(10,2)) AS price
FROM (
  SELECT upper(trim(sku)) AS sku, product_name, price,
         row_number() OVER (PARTITION BY upper(trim(sku))
                            ORDER BY purchase_date NULLS LAST, source_order_id NULLS LAST,
                                     source_item_id NULLS LAST, price NULLS LAST,
                                     product_name NULLS LAST) AS rn
  FROM feed_lines
  WHERE trim(sku) <> '' AND length(trim(sku)) <= 50
) s
WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM product_master p WHERE upper(trim(p.sku)) = s.sku)
"""

# Price and product id per SKU: the stored row (smallest id), else the new row.
SKU_CATALOGUE = f"""
SELECT sku, price, product_id FROM (
  SELECT upper(trim(sku)) AS sku, price, product_id,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY product_id) AS rn
  FROM product_master WHERE sku IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT sku, price, product_id FROM ({NEW_PRODUCTS})
"""

QUALIFYING_LINES = """
SELECT source_order_id, upper(trim(sku)) AS sku, quantity,
       upper(trim(customer_code)) AS code, purchase_date
FROM feed_lines
WHERE source_order_id IS NOT NULL
  AND trim(customer_code) <> '' AND length(trim(customer_code)) <= 6
  AND trim(sku) <> '' AND quantity >= 1
"""


def _order_lines(distinct: bool) -> str:
    return f"""
WITH q AS ({QUALIFYING_LINES}),
codes AS (SELECT source_order_id, min(code) AS customer_code FROM q GROUP BY 1),
cat AS ({SKU_CATALOGUE})
SELECT {"DISTINCT" if distinct else ""} q.source_order_id, q.sku, q.quantity, c.customer_code,
       cat.price, CAST(q.quantity * cat.price AS DECIMAL(10,2)) AS line_total, cat.product_id
FROM q JOIN codes c USING (source_order_id) LEFT JOIN cat USING (sku)
"""


ORDER_LINES = _order_lines(True)
ORDER_LINES_ALL = _order_lines(False)

ORDER_TOTALS = f"""
SELECT source_order_id, min(customer_code) AS customer_code, count(*) AS n_lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(20,2)) AS amount
FROM ({ORDER_LINES}) GROUP BY source_order_id
"""

LINES_BY_VALUE = f"""
SELECT *, row_number() OVER (ORDER BY line_total DESC NULLS LAST, source_order_id, sku, quantity) AS position
FROM ({ORDER_LINES})
"""

ORDER_QUEUE_BY_CUSTOMER = f"""
SELECT source_order_id, customer_code, amount,
       row_number() OVER (ORDER BY customer_code NULLS LAST, source_order_id) AS position
FROM ({ORDER_TOTALS})
"""

# An order's date: the earliest purchase date among its priced lines.
ORDER_DATES = f"""
SELECT source_order_id, min(purchase_date) AS order_date FROM ({QUALIFYING_LINES}) GROUP BY 1
"""

OPENING_BALANCES = """
SELECT upper(trim(sku)) AS sku, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS opening
FROM stock_levels WHERE sku IS NOT NULL GROUP BY 1
"""

CHECK_AVAILABILITY = f"""
WITH need AS (
  SELECT source_order_id, sku, sum(quantity) AS need FROM ({ORDER_LINES}) GROUP BY 1, 2
)
SELECT source_order_id,
       bool_and(coalesce(b.opening, 0) >= need) AS fits,
       CAST(sum(CASE WHEN coalesce(b.opening, 0) < need THEN 1 ELSE 0 END) AS INTEGER) AS short_skus
FROM need LEFT JOIN ({OPENING_BALANCES}) b USING (sku)
GROUP BY 1
"""

TOP_SKUS_BY_DEMAND = f"""
SELECT CAST(row_number() OVER (ORDER BY units DESC, sku) AS INTEGER) AS rank, sku, units, orders
FROM (SELECT sku, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT source_order_id) AS orders
      FROM ({ORDER_LINES}) GROUP BY sku)
ORDER BY units DESC, sku LIMIT 50
"""

CUSTOMER_ORDER_SUMMARY = f"""
SELECT t.customer_code, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ({ORDER_TOTALS}) t LEFT JOIN ({ORDER_DATES}) d USING (source_order_id)
GROUP BY t.customer_code
"""

TOP_CUSTOMERS_BY_VALUE = f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, customer_code) AS INTEGER) AS rank,
       customer_code, orders, amount
FROM ({CUSTOMER_ORDER_SUMMARY})
ORDER BY amount DESC NULLS LAST, customer_code LIMIT 100
"""

DAILY_DEMAND_BY_SKU = f"""
SELECT sku, order_date, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT source_order_id) AS orders
FROM ({ORDER_LINES}) l JOIN ({ORDER_DATES}) d USING (source_order_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
"""

REPEAT_CUSTOMER_COHORTS = f"""
WITH o AS (
  SELECT t.source_order_id, t.customer_code, d.order_date
  FROM ({ORDER_TOTALS}) t LEFT JOIN ({ORDER_DATES}) d USING (source_order_id)
),
c AS (
  SELECT customer_code, min(order_date) AS first_date FROM o GROUP BY 1
),
r AS (
  SELECT c.customer_code, c.first_date,
         coalesce(bool_or(date_diff('day', c.first_date, o.order_date) BETWEEN 1 AND 90), false) AS repeats
  FROM c JOIN o USING (customer_code) GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort, count(*) AS customers,
       CAST(sum(CASE WHEN repeats THEN 1 ELSE 0 END) AS BIGINT) AS repeaters,
       sum(CASE WHEN repeats THEN 1 ELSE 0 END) / count(*) AS repeat_rate
FROM r GROUP BY 1
"""

SALES_ROLLUP_GEO = f"""
WITH place AS (
  SELECT source_order_id, upper(trim(country)) AS country, upper(trim(state)) AS state, upper(trim(city)) AS city
  FROM (
    SELECT *, row_number() OVER (PARTITION BY source_order_id
      ORDER BY loaded_at NULLS LAST, source_item_id NULLS LAST, country NULLS LAST, state NULLS LAST, city NULLS LAST) AS rn
    FROM feed_lines WHERE source_order_id IS NOT NULL
  ) WHERE rn = 1
),
o AS (SELECT t.amount, p.country, p.state, p.city FROM ({ORDER_TOTALS}) t LEFT JOIN place p USING (source_order_id))
SELECT 3 AS level, country, state, city, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS amount FROM o GROUP BY 2, 3, 4
UNION ALL
SELECT 2, country, state, NULL, count(*), CAST(sum(amount) AS DECIMAL(20,2)) FROM o GROUP BY 2, 3
UNION ALL
SELECT 1, country, NULL, NULL, count(*), CAST(sum(amount) AS DECIMAL(20,2)) FROM o GROUP BY 2
UNION ALL
SELECT 0, NULL, NULL, NULL, count(*), CAST(sum(amount) AS DECIMAL(20,2)) FROM o
"""
