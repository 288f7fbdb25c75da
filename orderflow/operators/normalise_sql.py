"""Plain SQL statements of the normalisation loads, for checking them.

DuckDB over the input tables registered as views under their own names.
"""

from orderflow.operators.pricing_sql import NEW_PRODUCTS
from orderflow.schemas import CUSTOMER_ATTRIBUTES

_ATTRS = ", ".join(CUSTOMER_ATTRIBUTES)
_SURVIVOR_ORDER = ", ".join(
    ["purchase_date NULLS LAST", "source_order_id NULLS LAST", "source_item_id NULLS LAST"]
    + [f"{c} NULLS LAST" for c in CUSTOMER_ATTRIBUTES]
)

LOAD_CUSTOMERS = f"""
WITH l AS (
  SELECT *, upper(trim(customer_code)) AS code FROM feed_lines
  WHERE trim(customer_code) <> '' AND length(trim(customer_code)) <= 6
),
s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY {_SURVIVOR_ORDER}) AS rn FROM l)
  WHERE rn = 1
),
n AS (
  SELECT * FROM s
  WHERE NOT EXISTS (SELECT 1 FROM customer_master c WHERE upper(trim(c.customer_code)) = s.code)
)
SELECT (SELECT coalesce(max(customer_id), 0) FROM customer_master) + row_number() OVER (ORDER BY code) AS customer_id,
       code AS customer_code, {_ATTRS}
FROM n
"""

LOAD_PRODUCTS = NEW_PRODUCTS

_HEADER_ORDER = "loaded_at NULLS LAST, source_item_id NULLS LAST, shipping_service NULLS LAST, recipient_name NULLS LAST"

LOAD_ORDERS = f"""
WITH l AS (
  SELECT *, upper(trim(customer_code)) AS code FROM feed_lines
  WHERE source_order_id IS NOT NULL AND trim(customer_code) <> '' AND length(trim(customer_code)) <= 6
),
o AS (
  SELECT source_order_id, min(code) AS code, min(purchase_date) AS order_date, min(payment_date) AS payment_date,
         first(shipping_service ORDER BY {_HEADER_ORDER}) AS shipping_service,
         first(recipient_name ORDER BY {_HEADER_ORDER}) AS recipient_name
  FROM l GROUP BY 1
),
n AS (SELECT * FROM o WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.source_order_id = o.source_order_id)),
ids AS (
  SELECT upper(trim(customer_code)) AS code, min(customer_id) AS customer_id
  FROM customer_master WHERE customer_code IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT customer_code, customer_id FROM ({LOAD_CUSTOMERS})
)
SELECT (SELECT coalesce(max(order_id), 0) FROM order_headers) + row_number() OVER (ORDER BY source_order_id) AS order_id,
       source_order_id, ids.customer_id, order_date, payment_date, shipping_service, recipient_name,
       CAST(NULL AS VARCHAR) AS status
FROM n LEFT JOIN ids USING (code)
"""

SEED_STOCK = f"""
WITH p AS (
  SELECT product_id, upper(trim(sku)) AS sku FROM product_master WHERE sku IS NOT NULL
  UNION ALL
  SELECT product_id, sku FROM ({NEW_PRODUCTS})
),
m AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM stock_levels s WHERE upper(trim(s.sku)) = p.sku))
SELECT (SELECT coalesce(max(stock_id), 0) FROM stock_levels) + row_number() OVER (ORDER BY sku, product_id) AS stock_id,
       product_id, sku, CAST(0 AS BIGINT) AS quantity
FROM m
"""
