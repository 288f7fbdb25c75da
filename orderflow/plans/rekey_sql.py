"""The customers of a warehouse keyed by tax id, in DuckDB SQL."""

REKEY_CUSTOMERS_BY_TAX_ID = """
WITH stored AS (
    SELECT customer_id, customer_code, nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') AS digits
    FROM customer_master
), moved AS (
    SELECT *, CASE WHEN digits IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY digits) END AS kept_id
    FROM stored
), lines AS (
    SELECT *, nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') AS digits
    FROM feed_lines
), first_lines AS (
    SELECT digits, customer_code
    FROM lines
    WHERE digits IS NOT NULL AND digits NOT IN (SELECT digits FROM stored WHERE digits IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY digits
        ORDER BY purchase_date NULLS LAST, source_order_id NULLS LAST, source_item_id NULLS LAST, customer_code NULLS LAST
    ) = 1
), customers AS (
    SELECT customer_id, digits, customer_code FROM moved WHERE customer_id = kept_id
    UNION ALL
    SELECT (SELECT coalesce(max(kept_id), 0) FROM moved) + row_number() OVER (ORDER BY digits), digits, customer_code
    FROM first_lines
), new_headers AS (
    SELECT source_order_id, min(digits) AS digits
    FROM lines
    WHERE digits IS NOT NULL AND source_order_id IS NOT NULL
        AND source_order_id NOT IN (SELECT source_order_id FROM order_headers WHERE source_order_id IS NOT NULL)
    GROUP BY source_order_id
), headers AS (
    SELECT coalesce(m.kept_id, h.customer_id) AS customer_id FROM order_headers h LEFT JOIN moved m USING (customer_id)
    UNION ALL
    SELECT c.customer_id FROM new_headers n JOIN customers c USING (digits)
)
SELECT
    c.customer_id,
    c.digits AS tax_digits,
    c.customer_code,
    (SELECT count(*) FROM moved m WHERE m.kept_id = c.customer_id AND m.customer_id <> c.customer_id) AS merged,
    (SELECT count(*) FROM headers h WHERE h.customer_id = c.customer_id) AS orders
FROM customers c
"""
