"""Plain SQL statements of the stock queries, for checking them.

DuckDB over the input tables registered as views under their own names.
"""

from orderflow.operators.pricing_sql import OPENING_BALANCES, ORDER_DATES, ORDER_LINES

RESTOCK = f"""
WITH opening AS ({OPENING_BALANCES}),
mv AS (
  SELECT DISTINCT sku, quantity, reason, warehouse, moved_at, recorded_at
  FROM stock_moves
  WHERE trim(sku) <> '' AND recorded_at < TIMESTAMP '2025-01-01 00:00:00'
),
moved AS (
  SELECT upper(trim(sku)) AS sku, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS moved FROM mv GROUP BY 1
),
skus AS (
  SELECT sku FROM opening
  UNION
  SELECT upper(trim(sku)) FROM stock_moves WHERE trim(sku) <> ''
)
SELECT s.sku, coalesce(o.opening, 0) AS opening, coalesce(m.moved, 0) AS moved,
       coalesce(o.opening, 0) + coalesce(m.moved, 0) AS closing
FROM skus s LEFT JOIN opening o USING (sku) LEFT JOIN moved m USING (sku)
"""

STOCK_MOVE_DAILY_BALANCE = """
WITH m AS (
  SELECT DISTINCT sku, quantity, reason, warehouse, moved_at, recorded_at
  FROM stock_moves WHERE trim(sku) <> ''
),
d AS (
  SELECT upper(trim(sku)) AS sku, CAST(moved_at AS DATE) AS day,
         CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS net,
         CAST(sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS BIGINT) AS receipts
  FROM m GROUP BY 1, 2
)
SELECT sku, day, net, receipts, CAST(sum(net) OVER (PARTITION BY sku ORDER BY day) AS BIGINT) AS running
FROM d
"""

LATE_STOCK_MOVES = """
SELECT move_id, sku, quantity, moved_at, recorded_at,
       CAST((epoch_us(recorded_at) - epoch_us(moved_at)) // 3600000000 AS BIGINT) AS hours_late
FROM stock_moves
WHERE epoch_us(recorded_at) - epoch_us(moved_at) > 86400000000
"""

DUPLICATE_STOCK_MOVES = """
SELECT move_id, original_move_id FROM (
  SELECT move_id,
         min(move_id) OVER (PARTITION BY sku, quantity, reason, warehouse, moved_at, recorded_at) AS original_move_id
  FROM stock_moves
) WHERE move_id > original_move_id
"""

STOCK_DUPLICATE_SKUS = """
SELECT upper(trim(sku)) AS sku, list_sort(list(stock_id)) AS stock_ids,
       CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity,
       bool_or(quantity IS NULL) AS has_null_quantity
FROM stock_levels WHERE trim(sku) <> ''
GROUP BY 1 HAVING count(*) >= 2
"""

UNSTOCKED_SKUS = f"""
SELECT sku, count(DISTINCT source_order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units
FROM ({ORDER_LINES}) l
WHERE NOT EXISTS (SELECT 1 FROM stock_levels s WHERE upper(trim(s.sku)) = l.sku)
GROUP BY sku
"""

STOCK_ON_ORDER_DAY = f"""
WITH need AS (SELECT source_order_id, sku, sum(quantity) AS need FROM ({ORDER_LINES}) GROUP BY 1, 2),
mv AS (
  SELECT upper(trim(sku)) AS sku, CAST(moved_at AS DATE) AS day, sum(coalesce(quantity, 0)) AS moved
  FROM (SELECT DISTINCT sku, quantity, reason, warehouse, moved_at, recorded_at FROM stock_moves WHERE trim(sku) <> '')
  GROUP BY 1, 2
),
r AS (
  SELECT n.source_order_id, d.order_date,
         need - coalesce(b.opening, 0)
              - coalesce((SELECT sum(moved) FROM mv WHERE mv.sku = n.sku AND mv.day <= d.order_date), 0) AS short
  FROM need n LEFT JOIN ({ORDER_DATES}) d USING (source_order_id) LEFT JOIN ({OPENING_BALANCES}) b USING (sku)
)
SELECT source_order_id, order_date,
       CASE WHEN order_date IS NOT NULL THEN bool_and(short <= 0) END AS fits,
       CASE WHEN order_date IS NOT NULL THEN CAST(count(*) FILTER (WHERE short > 0) AS INTEGER) END AS short_skus,
       CASE WHEN order_date IS NOT NULL THEN CAST(sum(greatest(short, 0)) AS BIGINT) END AS short_units
FROM r GROUP BY 1, 2
"""
