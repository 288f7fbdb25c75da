"""A fulfilment run and its reports against an independent sequential run."""

from collections import defaultdict
from decimal import Decimal

import pytest

from orderflow import jobs
from orderflow.operators import pricing_sql, stock_sql
from orderflow.plans import etl

from compare import duck
from datadir import data_root
from sequential import serve_with_turns


def _records(con, sql):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return [dict(zip(names, r)) for r in res.fetchall()]


@pytest.fixture(scope="module")
def expected():
    root = data_root("odd")
    con = duck(root)
    lines = _records(con, pricing_sql.ORDER_LINES)
    totals = {r["source_order_id"]: r for r in _records(con, pricing_sql.ORDER_TOTALS)}
    done = {r[0] for r in con.execute(
        "SELECT DISTINCT source_order_id FROM order_headers WHERE lower(trim(status)) = 'processed'").fetchall()}
    visited = sorted((o for o in totals if o not in done), key=lambda o: (totals[o]["customer_code"], o))
    opening = {r["sku"]: r["closing"] for r in _records(con, stock_sql.RESTOCK)}
    status, closing, blocked = serve_with_turns(lines, opening, visited)
    return dict(root=root, lines=lines, totals=totals, status=status, opening=opening, closing=closing,
                blocked=blocked, visited=visited)


def test_process_orders_matches_sequential_run(spark, expected):
    got = {r["source_order_id"]: (r["position"], r["status"]) for r in etl.process_orders_job(spark, expected["root"]).collect()}
    want = {o: (i + 1, expected["status"][o]) for i, o in enumerate(expected["visited"])}
    assert got == want


def test_debit_stock_matches(spark, expected):
    got = {r["sku"]: (r["opening"], r["closing"]) for r in jobs.debit_stock_job(spark, expected["root"]).collect()}
    for sku, (opening, closing) in got.items():
        assert opening == expected["opening"].get(sku, 0)
        assert closing == expected["closing"].get(sku, 0)


def test_shortage_by_sku_matches(spark, expected):
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for (o, s), (need, bal) in expected["blocked"].items():
        want[s][0] += 1
        want[s][1] += need - bal
        amount = expected["totals"][o]["amount"]
        want[s][2] += amount if amount is not None else 0
    got = {r["sku"]: [r["orders_blocked"], r["units_short"], r["value_blocked"] or Decimal(0)] for r in jobs.shortage_by_sku_job(spark, expected["root"]).collect()}
    assert got == {k: v for k, v in want.items()}


def test_backorder_demand_matches(spark, expected):
    want = defaultdict(lambda: [0, 0])
    per_order = defaultdict(lambda: defaultdict(int))
    for r in expected["lines"]:
        per_order[r["source_order_id"]][r["sku"]] += r["quantity"]
    for o, st in expected["status"].items():
        if st == "pending":
            for s, n in per_order[o].items():
                want[s][0] += 1
                want[s][1] += n
    got = {r["sku"]: [r["pending_orders"], r["pending_units"]] for r in jobs.backorder_demand_job(spark, expected["root"]).collect()}
    assert got == dict(want)


def test_stock_cover_days(spark, expected):
    rows = jobs.stock_cover_days_job(spark, expected["root"]).collect()
    assert rows
    for r in rows:
        assert r["closing"] == expected["closing"].get(r["sku"], 0)
        if r["daily_rate"] > 0:
            assert abs(r["days_of_cover"] - max(r["closing"], 0) / r["daily_rate"]) < 1e-9
        else:
            assert r["days_of_cover"] is None


def test_restock_recommendation_follows_backorders(spark, expected):
    back = {r["sku"]: r for r in jobs.backorder_demand_job(spark, expected["root"]).collect()}
    rec = {r["sku"]: r["recommended"] for r in jobs.restock_recommendation_job(spark, expected["root"]).collect()}
    want = {}
    for sku, r in back.items():
        need = r["pending_units"] - max(r["closing"], 0)
        if need > 0:
            want[sku] = need
    assert rec == want


def test_pending_order_aging_buckets(spark, expected):
    rows = jobs.pending_order_aging_job(spark, expected["root"]).collect()
    pending = {o for o, s in expected["status"].items() if s == "pending"}
    assert {r["source_order_id"] for r in rows} == pending
    for r in rows:
        age = r["age_days"]
        if age is None:
            assert r["bucket"] is None
        else:
            assert r["bucket"] == ("0-7" if age <= 7 else "8-30" if age <= 30 else "31-90" if age <= 90 else ">90")


def test_purchases_dated_with_first_staging_line(spark, expected):
    con = duck(expected["root"])
    first = dict(con.execute(
        "SELECT source_order_id, min(purchase_date) FROM feed_lines WHERE source_order_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    rows = etl.processed_purchases_job(spark, expected["root"]).collect()
    processed = {o for o, s in expected["status"].items() if s == "processed"}
    assert {r["source_order_id"] for r in rows} == processed
    assert all(r["purchase_date"] == first[r["source_order_id"]] for r in rows)
    assert len({r["purchase_id"] for r in rows}) == len(rows)


def test_fill_rate_by_day_matches(spark, expected):
    con = duck(expected["root"])
    dates = dict(con.execute(pricing_sql.ORDER_DATES).fetchall())
    want = defaultdict(lambda: [0, 0])
    for o in expected["visited"]:
        d = dates.get(o)
        want[d][0] += 1
        want[d][1] += expected["status"][o] == "processed"
    got = {r["order_date"]: [r["visited"], r["processed"]] for r in jobs.fill_rate_by_day_job(spark, expected["root"]).collect()}
    assert got == dict(want)


def test_fulfilment_by_shipping_service_matches(spark, expected):
    con = duck(expected["root"])
    service = dict(con.execute("""
      SELECT source_order_id, lower(trim(shipping_service)) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_order_id
          ORDER BY loaded_at NULLS LAST, source_item_id NULLS LAST, shipping_service NULLS LAST) AS rn
        FROM feed_lines WHERE source_order_id IS NOT NULL) WHERE rn = 1""").fetchall())
    want = defaultdict(lambda: [0, 0])
    for o in expected["visited"]:
        want[service.get(o)][0 if expected["status"][o] == "processed" else 1] += 1
    got = {r["shipping_service"]: [r["processed"], r["pending"]] for r in jobs.fulfilment_by_shipping_service_job(spark, expected["root"]).collect()}
    assert got == dict(want)


def test_status_transitions_match(spark, expected):
    con = duck(expected["root"])
    stored = {}
    for o, oid, st in con.execute(
        "SELECT source_order_id, order_id, lower(trim(status)) FROM order_headers WHERE source_order_id IS NOT NULL ORDER BY order_id"
    ).fetchall():
        stored.setdefault(o, st)
    want = defaultdict(int)
    for o in expected["totals"]:
        before = stored.get(o) or "none"
        after = expected["status"].get(o, before)
        want[(before, after)] += 1
    got = {(r["status_before"], r["status_after"]): r["orders"] for r in jobs.status_transitions_job(spark, expected["root"]).collect()}
    assert got == dict(want)


def test_pending_purchases_cover_every_line_of_pending_orders(spark, expected):
    rows = etl.pending_purchases_job(spark, expected["root"]).collect()
    pending = {o for o, s in expected["status"].items() if s == "pending"}
    lines = [r for r in expected["lines"] if r["source_order_id"] in pending]
    assert len(rows) == len(lines)
    assert {r["source_order_id"] for r in rows} == pending
    assert all(r["status"] == "pending" for r in rows)


def test_fulfilment_ledger_carries_full_totals(spark, expected):
    rows = etl.record_fulfilments_job(spark, expected["root"]).collect()
    assert [r["source_order_id"] for r in sorted(rows, key=lambda r: r["fulfilment_id"])] == expected["visited"]
    for r in rows:
        assert r["amount"] == expected["totals"][r["source_order_id"]]["amount"]
        assert r["status"] == expected["status"][r["source_order_id"]]
        assert str(r["fulfilment_date"]) == "2025-01-01"


def test_order_statuses_cover_stored_and_new_headers(spark, expected):
    from orderflow.operators import normalise_sql

    con = duck(expected["root"])
    stored = con.execute("SELECT count(*) FROM order_headers").fetchall()[0][0]
    new = con.execute(f"SELECT count(*) FROM ({normalise_sql.LOAD_ORDERS})").fetchall()[0][0]
    rows = jobs.update_order_status_job(spark, expected["root"]).collect()
    assert len(rows) == stored + new
    for r in rows:
        if r["source_order_id"] in expected["status"]:
            assert r["status"] == expected["status"][r["source_order_id"]]
