"""Helpers comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "feed_lines", "feed_files", "customer_master", "product_master", "stock_levels",
    "stock_moves", "order_headers", "lineitem", "orders", "customer", "part", "nation",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v else None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows(recs, columns)


def assert_same(df, con, sql: str):
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
