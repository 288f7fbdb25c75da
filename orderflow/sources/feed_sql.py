"""Plain SQL statements of the raw-file queries, for checking them.

DuckDB over feed_files registered as a view under its own name.
"""

from orderflow.schemas import FEED_COLUMNS, FEED_TYPES, TEXT_COLUMNS, text_limit

HEADER = ";".join(FEED_COLUMNS)


def _typed(c: str) -> str:
    raw = f"nullif(f[{FEED_COLUMNS.index(c) + 1}], '')"
    if c in ("source_product_id", "source_order_id", "source_item_id"):
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS BIGINT) END"
    if c in ("purchase_date", "payment_date"):
        return f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({raw} AS DATE) END"
    if c == "quantity":
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS INTEGER) END"
    if c == "price":
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]{{1,8}}([.][0-9]{{1,2}})?') THEN TRY_CAST({raw} AS DECIMAL(10,2)) END"
    return raw


_TYPE_FAULT = " OR ".join(
    f"(nullif(f[{FEED_COLUMNS.index(c) + 1}], '') IS NOT NULL AND {c} IS NULL)" for c in FEED_TYPES
)
_LENGTH_FAULT = " OR ".join(f"coalesce(length({c}) > {text_limit(c)}, false)" for c in TEXT_COLUMNS)

PARSED_LINES = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM feed_files),
d AS (SELECT file_name, line_no, line, string_split(line, ';') AS f FROM l WHERE line_no > 1 AND line <> ''),
t AS (SELECT file_name, line_no, line, f, {", ".join(f"{_typed(c)} AS {c}" for c in FEED_COLUMNS)} FROM d)
SELECT *, CASE WHEN len(f) <> 25 THEN 'field_count'
               WHEN {_TYPE_FAULT} THEN 'type'
               WHEN quantity IS NULL OR quantity < 1 THEN 'quantity'
               WHEN {_LENGTH_FAULT} THEN 'length' END AS reason
FROM t
"""

READ_FEED = f"""
SELECT file_name, line_no, {", ".join(FEED_COLUMNS)} FROM ({PARSED_LINES}) WHERE reason IS NULL
"""

VALIDATE_FEED = f"""
SELECT file_name, line_no, reason, line FROM ({PARSED_LINES}) WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, 'header', regexp_replace(line, '\\r$', '') FROM feed_files
WHERE line_no = 1 AND regexp_replace(line, '\\r$', '') <> '{HEADER}'
"""

FILE_LOAD_MANIFEST = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM feed_files),
e AS (SELECT file_name, max(CASE WHEN line <> '' THEN line_no END) AS last_line,
             coalesce(bool_or(line_no = 1 AND line = '{HEADER}'), false) AS header_ok
      FROM l GROUP BY 1),
s AS (SELECT l.file_name, string_agg(l.line, chr(10) ORDER BY l.line_no) AS content
      FROM l JOIN e USING (file_name) WHERE l.line_no <= e.last_line GROUP BY 1),
p AS (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
             count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines
      FROM ({PARSED_LINES}) GROUP BY 1)
SELECT e.file_name, coalesce(p.data_lines, 0) AS data_lines, coalesce(p.valid_lines, 0) AS valid_lines,
       coalesce(p.rejected_lines, 0) AS rejected_lines, e.header_ok,
       (SELECT min(o.file_name) FROM s o WHERE o.content = s.content AND o.file_name <> s.file_name) AS same_as
FROM e LEFT JOIN s USING (file_name) LEFT JOIN p USING (file_name)
"""
