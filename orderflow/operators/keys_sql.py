"""Plain SQL statements of the key and integrity queries, for checking them.

DuckDB over the input tables registered as views under their own names.
"""

ASSIGN_IDS = """
SELECT sku, row_number() OVER (ORDER BY sku) AS id
FROM (SELECT DISTINCT upper(trim(sku)) AS sku FROM feed_lines WHERE trim(sku) <> '')
"""


def _primary(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{key}' AS key_name, CAST({key} AS VARCHAR) AS key_value, "
        f"count(*) AS rows FROM {table} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"
    )


def _natural(table: str, key: str, normalise: bool) -> str:
    k = f"upper(trim({key}))" if normalise else key
    return (
        f"SELECT '{table}', '{key}', CAST({k} AS VARCHAR), count(*) FROM {table} "
        f"WHERE {key} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    )


DUPLICATE_KEYS = "\nUNION ALL\n".join(
    [
        _primary("customer_master", "customer_id"),
        _primary("product_master", "product_id"),
        _primary("stock_levels", "stock_id"),
        _primary("order_headers", "order_id"),
        _primary("stock_moves", "move_id"),
        _natural("product_master", "sku", True),
        _natural("customer_master", "customer_code", True),
        _natural("stock_levels", "sku", True),
        _natural("order_headers", "source_order_id", False),
    ]
)

ORPHAN_ROWS = """
SELECT 'order_headers' AS child_table, order_id AS child_id, 'customer_id' AS fk_column, customer_id AS fk_value
FROM order_headers h
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = h.customer_id)
UNION ALL
SELECT 'stock_levels', stock_id, 'product_id', product_id
FROM stock_levels s
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_master p WHERE p.product_id = s.product_id)
"""
