"""Plain SQL statements of the data-quality queries, for checking them.

DuckDB over the input tables registered as views under their own names.
"""

from orderflow.schemas import CUSTOMER_ATTRIBUTES, FEED_COLUMNS, FEED_TYPES, STAGING_SCHEMA, text_limit


def _profile_row(c: str) -> str:
    text = c not in FEED_TYPES
    blanks = f"count(*) FILTER (WHERE trim({c}) = '')" if text else "0"
    over = f"count(*) FILTER (WHERE length({c}) > {text_limit(c)})" if text else "0"
    return (
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"CAST({blanks} AS BIGINT) AS blanks, CAST({over} AS BIGINT) AS over_limit, "
        f"count(DISTINCT {c}) AS distinct_values FROM feed_lines"
    )


STAGING_PROFILE = "\nUNION ALL\n".join(_profile_row(c) for c in FEED_COLUMNS)

_ALL_STAGING = ", ".join(f.name for f in STAGING_SCHEMA.fields)

DUPLICATE_STAGING_LINES = f"""
SELECT batch_id, source_order_id, source_item_id, sku, count(*) AS copies
FROM feed_lines GROUP BY {_ALL_STAGING} HAVING count(*) > 1
"""

LATE_LINES = """
SELECT batch_id, source_order_id, source_item_id, purchase_date, loaded_at,
       CAST(date_diff('day', purchase_date, CAST(loaded_at AS DATE)) AS INTEGER) AS days_late
FROM feed_lines
WHERE purchase_date IS NOT NULL AND date_diff('day', purchase_date, CAST(loaded_at AS DATE)) > 2
"""

CUSTOMERS_BY_TAX_ID = """
WITH p AS (
  SELECT regexp_replace(tax_id, '[^0-9]', '', 'g') AS t, upper(trim(customer_code)) AS c FROM feed_lines
  UNION
  SELECT regexp_replace(tax_id, '[^0-9]', '', 'g'), upper(trim(customer_code)) FROM customer_master
)
SELECT t AS tax_digits, list_sort(list(c)) AS codes, CAST(count(*) AS INTEGER) AS n_codes
FROM p WHERE t <> '' AND c <> ''
GROUP BY t HAVING count(*) >= 2
"""

_SURVIVOR_ORDER = ", ".join(
    ["purchase_date NULLS LAST", "source_order_id NULLS LAST", "source_item_id NULLS LAST"]
    + [f"{c} NULLS LAST" for c in CUSTOMER_ATTRIBUTES]
)

CUSTOMER_ADDRESS_VARIANTS = f"""
WITH l AS (SELECT *, upper(trim(customer_code)) AS code FROM feed_lines WHERE trim(customer_code) <> ''),
n AS (
  SELECT code, count(*) AS n_addresses FROM (
    SELECT DISTINCT code, address1, address2, address3, city, state, postal_code, country FROM l
  ) GROUP BY code
),
k AS (
  SELECT code, address1, postal_code FROM (
    SELECT code, address1, postal_code, row_number() OVER (PARTITION BY code ORDER BY {_SURVIVOR_ORDER}) AS rn FROM l
  ) WHERE rn = 1
)
SELECT n.code AS customer_code, n_addresses, k.address1 AS kept_address1, k.postal_code AS kept_postal_code
FROM n JOIN k USING (code)
"""

ORDER_CUSTOMER_CONFLICTS = """
SELECT source_order_id, list_sort(list(DISTINCT code)) AS codes, count(*) AS lines
FROM (
  SELECT source_order_id, upper(trim(customer_code)) AS code FROM feed_lines
  WHERE source_order_id IS NOT NULL AND trim(customer_code) <> ''
) GROUP BY 1 HAVING count(DISTINCT code) >= 2
"""

SKU_PRICE_CHANGES = """
SELECT sku, count(DISTINCT price) AS n_prices, min(price) AS min_price, max(price) AS max_price,
       first(price ORDER BY purchase_date NULLS LAST, source_order_id NULLS LAST, price) AS first_price,
       first(price ORDER BY purchase_date DESC NULLS LAST, source_order_id DESC NULLS LAST, price DESC) AS last_price
FROM (
  SELECT upper(trim(sku)) AS sku, price, purchase_date, source_order_id
  FROM feed_lines WHERE trim(sku) <> '' AND price IS NOT NULL
) GROUP BY sku
"""

PRICE_MISMATCH_LINES = """
WITH cat AS (
  SELECT sku, price FROM (
    SELECT upper(trim(sku)) AS sku, price,
           row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY product_id) AS rn
    FROM product_master WHERE sku IS NOT NULL
  ) WHERE rn = 1 AND price IS NOT NULL
),
l AS (SELECT upper(trim(sku)) AS sku, price, quantity FROM feed_lines WHERE price IS NOT NULL)
SELECT l.sku, c.price AS catalogue_price,
       count(*) FILTER (WHERE l.price <> c.price) AS lines_differing,
       count(*) AS lines_total,
       CAST(sum(CASE WHEN l.price <> c.price THEN l.quantity * (l.price - c.price) END) AS DECIMAL(22,2)) AS value_gap
FROM l JOIN cat c USING (sku)
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE l.price <> c.price) > 0
"""

CURRENCY_MIX = """
SELECT upper(trim(currency)) AS currency, count(*) AS lines, count(DISTINCT source_order_id) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM feed_lines GROUP BY 1
"""

CUSTOMER_CONTACT_ISSUES = """
SELECT * FROM (
  SELECT upper(trim(customer_code)) AS customer_code,
         NOT bool_or(email IS NOT NULL) AS no_email,
         bool_or(email IS NOT NULL AND (length(email) - length(replace(email, '@', '')) <> 1
                                        OR regexp_matches(email, '\\s'))) AS bad_email,
         bool_or(tax_id IS NOT NULL
                 AND NOT regexp_full_match(regexp_replace(tax_id, '[.\\-]', '', 'g'), '[0-9]{11}')) AS bad_tax_id,
         NOT bool_or(phone IS NOT NULL) AS no_phone
  FROM feed_lines WHERE trim(customer_code) <> ''
  GROUP BY 1
) WHERE no_email OR bad_email OR bad_tax_id OR no_phone
"""

PAYMENT_DELAY_STATS = """
WITH o AS (
  SELECT source_order_id, min(purchase_date) AS p, min(payment_date) AS pay
  FROM feed_lines WHERE source_order_id IS NOT NULL GROUP BY 1
)
SELECT CAST(date_trunc('month', p) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE pay IS NULL) AS unpaid,
       count(*) FILTER (WHERE pay < p) AS early,
       avg(date_diff('day', p, pay)) AS avg_days,
       CAST(max(date_diff('day', p, pay)) AS INTEGER) AS max_days
FROM o WHERE p IS NOT NULL GROUP BY 1
"""

CUSTOMER_ADDRESS_HISTORY = """
WITH l AS (
  SELECT upper(trim(customer_code)) AS code, purchase_date, source_order_id, source_item_id,
         address1, postal_code, city, state, country
  FROM feed_lines WHERE trim(customer_code) <> '' AND purchase_date IS NOT NULL
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY purchase_date, source_order_id NULLS LAST,
           source_item_id NULLS LAST, address1 NULLS LAST, postal_code NULLS LAST, city NULLS LAST,
           state NULLS LAST, country NULLS LAST) AS rn
  FROM l
),
c AS (
  SELECT *, CASE WHEN rn = 1 OR (address1, postal_code, city, state, country) IS DISTINCT FROM
                   lag((address1, postal_code, city, state, country)) OVER (PARTITION BY code ORDER BY rn)
            THEN 1 ELSE 0 END AS chg
  FROM o
),
v AS (SELECT *, sum(chg) OVER (PARTITION BY code ORDER BY rn) AS version FROM c),
ver AS (
  SELECT code, version, first(address1 ORDER BY rn) AS address1, first(postal_code ORDER BY rn) AS postal_code,
         first(city ORDER BY rn) AS city, first(state ORDER BY rn) AS state, first(country ORDER BY rn) AS country,
         min(purchase_date) AS valid_from
  FROM v GROUP BY code, version
)
SELECT code AS customer_code, CAST(version AS INTEGER) AS version, address1, postal_code, city, state, country,
       valid_from, lead(valid_from) OVER (PARTITION BY code ORDER BY version) AS valid_to,
       version = max(version) OVER (PARTITION BY code) AS is_current
FROM ver
"""

_LINE_KEY = "concat_ws(chr(31), " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in FEED_COLUMNS) + ")"

REDELIVERED_BATCHES = f"""
WITH d AS (SELECT DISTINCT batch_id, {", ".join(FEED_COLUMNS)} FROM feed_lines),
c AS (
  SELECT batch_id, count(*) AS line_count, string_agg(md5({_LINE_KEY}), ',' ORDER BY md5({_LINE_KEY})) AS content
  FROM d GROUP BY 1
),
f AS (SELECT batch_id, min(loaded_at) AS first_load FROM feed_lines GROUP BY 1),
b AS (SELECT c.*, f.first_load FROM c JOIN f USING (batch_id))
SELECT batch_id, original_batch_id, line_count FROM (
  SELECT batch_id, line_count,
         first_value(batch_id) OVER (PARTITION BY content ORDER BY first_load NULLS LAST, batch_id) AS original_batch_id
  FROM b
) WHERE original_batch_id <> batch_id
"""

# Connected components by brute force: every code reaches every code that
# shares a fact with it, transitively; its cluster is the smallest reached.
CUSTOMER_IDENTITY_RESOLUTION = """
WITH RECURSIVE src AS (
  SELECT upper(trim(customer_code)) AS code, regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax,
         lower(trim(email)) AS email
  FROM feed_lines WHERE trim(customer_code) <> ''
  UNION ALL
  SELECT upper(trim(customer_code)), regexp_replace(tax_id, '[^0-9]', '', 'g'), lower(trim(email))
  FROM customer_master WHERE trim(customer_code) <> ''
),
facts AS (
  SELECT DISTINCT code, 't:' || tax AS fact FROM src WHERE tax <> ''
  UNION
  SELECT DISTINCT code, 'e:' || email FROM src WHERE email <> ''
),
codes AS (SELECT DISTINCT code FROM src),
edges AS (SELECT DISTINCT a.code AS a, b.code AS b FROM facts a JOIN facts b USING (fact) WHERE a.code <> b.code),
reach(code, other) AS (
  SELECT code, code FROM codes
  UNION
  SELECT r.code, e.b FROM reach r JOIN edges e ON r.other = e.a
),
clusters AS (SELECT code, min(other) AS cluster FROM reach GROUP BY code)
SELECT code AS customer_code, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM clusters
"""
