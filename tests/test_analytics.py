"""Queries without a plain SQL statement, against brute-force versions."""

import math
import re
import tempfile
from collections import defaultdict


from orderflow import jobs
from orderflow.operators import pricing_sql
from orderflow.operators.identity import all_codes, identity_facts, resolve_identities
from orderflow.sources.tables import read_table

from compare import duck
from datadir import data_root


def _code(v):
    return (v or "").strip(" ").upper()


def test_identity_clusters_match_union_find(spark):
    root = data_root("odd")
    staging = read_table(spark, root, "feed_lines")
    customers = read_table(spark, root, "customer_master")
    got = {r["customer_code"]: (r["cluster"], r["size"]) for r in jobs.customer_identity_resolution_job(spark, root).collect()}

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_fact = defaultdict(set)
    for df in (staging, customers):
        for r in df.select("customer_code", "tax_id", "email").collect():
            code = _code(r["customer_code"])
            if not code:
                continue
            find(code)
            tax = re.sub(r"[^0-9]", "", r["tax_id"] or "")
            if tax:
                by_fact["t:" + tax].add(code)
            email = (r["email"] or "").strip(" ").lower()
            if email:
                by_fact["e:" + email].add(code)
    for codes in by_fact.values():
        codes = sorted(codes)
        for c in codes[1:]:
            parent[find(c)] = find(codes[0])
    groups = defaultdict(list)
    for c in list(parent):
        groups[find(c)].append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    assert got == want


def test_identity_on_a_chain(spark):
    # Made-up codes and facts for the test: A-B share a tax id, B-C an email, D alone.
    rows = [("A", "111", None), ("B", "111", "b@x"), ("C", None, "b@x"), ("D", "999", None)]
    df = spark.createDataFrame(rows, "customer_code string, tax_id string, email string")
    got = {r[0]: (r[1], r[2]) for r in resolve_identities(all_codes(df), identity_facts(df)).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1)}


def test_approx_distinct_buyers_within_five_percent(spark):
    root = data_root("sf0.01")
    got = {r[0]: r[1] for r in jobs.approx_distinct_buyers_by_day_job(spark, root).collect()}
    exact = dict(duck(root).execute(
        "SELECT purchase_date, count(DISTINCT CASE WHEN trim(customer_code) <> '' THEN upper(trim(customer_code)) END) "
        "FROM feed_lines WHERE purchase_date IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_of_rank(spark):
    root = data_root("sf0.01")
    con = duck(root)
    sql = f"""
      SELECT CAST(date_trunc('month', d.order_date) AS DATE) AS month, t.amount
      FROM ({pricing_sql.ORDER_TOTALS}) t JOIN ({pricing_sql.ORDER_DATES}) d USING (source_order_id)
      WHERE t.amount IS NOT NULL AND d.order_date IS NOT NULL"""
    amounts = defaultdict(list)
    for month, amount in con.execute(sql).fetchall():
        amounts[month].append(amount)
    for r in jobs.approx_order_value_quantiles_job(spark, root).collect():
        values = sorted(amounts[r["month"]])
        n = len(values)
        assert r["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_top_skus_exact_share(spark):
    root = data_root("sf0.01")
    got = {r["sku"]: r["lines"] for r in jobs.approx_top_skus_job(spark, root).collect()}
    rows = duck(root).execute(
        "SELECT upper(trim(sku)), count(*) FROM feed_lines WHERE trim(sku) <> '' GROUP BY 1"
    ).fetchall()
    n = sum(c for _, c in rows)
    assert set(got) == {s for s, c in rows if c >= 0.01 * n}
