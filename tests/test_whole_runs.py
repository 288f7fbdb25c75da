"""Runs over a new installation, a replayed year, merged tables and checked keys."""

import datetime as dt
from collections import defaultdict

import pytest

from orderflow.operators.normalise import load_customers
from orderflow.plans.etl import EtlRun, OrphansAdded, publish_checked_run_job, reset_tables_job
from orderflow.plans.merge import merge_customers, merge_duplicate_records_job, merge_orders, merge_stock
from orderflow.plans.rekey import rekey_customers
from orderflow.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, PURCHASES_SCHEMA, STOCK_SCHEMA
from orderflow.sources.tables import read_table

from datadir import data_root


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def test_merged_rows_by_hand(spark):
    # Made-up rows.  Codes and SKUs match whatever their case and padding; blank ones never do.
    pad = (None,) * 12
    customers = [(1, "AB ", *pad), (2, "ab", *pad), (3, " ", *pad), (4, None, *pad), (5, " ", *pad), (6, "C", *pad)]
    merged = merge_customers(spark.createDataFrame(customers, CUSTOMERS_SCHEMA))
    assert [tuple(r) for r in merged.removed.collect()] == [(2, 1)]
    assert sorted(r["customer_id"] for r in merged.kept.collect()) == [1, 3, 4, 5, 6]

    def header(order_id, source, customer, status):
        return (order_id, source, customer, None, None, None, None, status)

    headers = [
        header(1, 10, 2, None), header(2, 10, 6, " Processed"), header(3, 11, 6, "pending"),
        header(4, 11, 6, None), header(5, None, 2, "odd"), header(6, None, 99, None),
    ]
    orders = merge_orders(spark.createDataFrame(headers, ORDERS_SCHEMA), merged.removed)
    assert sorted(tuple(r) for r in orders.removed.collect()) == [(2, 1), (4, 3)]
    kept = {r["order_id"]: (r["customer_id"], r["status"]) for r in orders.kept.collect()}
    assert kept == {1: (1, "processed"), 3: (6, "pending"), 5: (1, "odd"), 6: (99, None)}

    rows = [(1, 1, "x", None), (2, 1, "X ", 5), (3, 2, "x", -2), (4, 3, "Y", None), (5, 3, None, 1), (6, 3, None, 1)]
    stock = merge_stock(spark.createDataFrame(rows, STOCK_SCHEMA))
    assert sorted(tuple(r) for r in stock.removed.collect()) == [(2, 1), (3, 1)]
    assert {r["stock_id"]: r["quantity"] for r in stock.kept.collect()} == {1: 3, 4: None, 5: 1, 6: 1}
    assert merge_stock(stock.kept).removed.count() == 0


def test_merge_of_stored_tables(spark):
    root = data_root("odd")
    removed = _dicts(merge_duplicate_records_job(spark, root))
    assert {r["table_name"] for r in removed} == {"customer_master", "order_headers", "stock_levels"}
    by_order = defaultdict(list)
    for r in read_table(spark, root, "order_headers").collect():
        if r["source_order_id"] is not None:
            by_order[r["source_order_id"]].append(r["order_id"])
    want = {(i, min(ids)) for ids in by_order.values() for i in ids if i != min(ids)}
    assert {(r["removed_id"], r["kept_id"]) for r in removed if r["table_name"] == "order_headers"} == want


def test_customers_by_tax_id_by_hand(spark):
    # Made-up tax ids.  Stored customers 1 and 2 are one person; the second new one has two codes.
    pad = (None,) * 10
    stored = [(1, "A", "n", "1.2-3", *pad), (2, "B", "n", "123", *pad), (3, "C", "n", "-", *pad)]
    customers = spark.createDataFrame(stored, CUSTOMERS_SCHEMA)
    day = dt.date(2024, 1, 2)
    lines = [("A", "12-3", day, 1), ("E", "9/9", day, 3), ("D", "99", day, 2), (" F", "4", None, 4), ("G", "..", day, 5), ("H", None, day, 6)]
    staging = spark.createDataFrame(lines, "customer_code string, tax_id string, purchase_date date, source_order_id long")
    for name in ["source_item_id", *CUSTOMERS_SCHEMA.names[2:]]:
        if name not in staging.columns:
            staging = staging.selectExpr("*", f"CAST(NULL AS string) AS {name}")
    new = load_customers(staging, customers, key="tax_id")
    assert sorted((r["customer_id"], r["customer_code"], r["tax_id"]) for r in new.collect()) == [(4, " F", "4"), (5, "D", "99")]
    with pytest.raises(ValueError, match="phone"):
        load_customers(staging, customers, key="phone")


def test_moving_to_tax_ids_twice_changes_nothing(spark, tmp_path):
    root = data_root("odd")
    staging = read_table(spark, root, "feed_lines")

    def tables(run):
        return [sorted(map(str, run._read(run.wh.published(), name).collect())) for name in ("customers", "orders")]

    first = EtlRun(spark, root, str(tmp_path), "first")
    once = {r["customer_id"]: r for r in _dicts(rekey_customers(first, staging))}
    assert sum(r["merged"] for r in once.values()) > 0
    digits = [r["tax_digits"] for r in once.values() if r["tax_digits"] is not None]
    assert len(digits) == len(set(digits))
    before = tables(first)
    second = EtlRun(spark, root, str(tmp_path), "second")
    again = {r["customer_id"]: r for r in _dicts(rekey_customers(second, staging))}
    assert again == {i: {**r, "merged": 0} for i, r in once.items()}
    assert tables(second) == before


def test_a_run_adds_no_orphans(spark):
    rows = {(r["child_table"], r["fk_column"]): r for r in _dicts(publish_checked_run_job(spark, data_root("odd")))}
    assert len(rows) == 7
    assert all(r["orphans_added"] == 0 for r in rows.values())
    assert rows["orders", "customer_id"]["orphans_before"] > 0
    assert rows["purchases", "order_id"]["rows_added"] > 0


def test_a_run_that_adds_orphans_is_not_published(spark, tmp_path):
    run = EtlRun(spark, data_root("sf0.001"), str(tmp_path), "bad")
    orphan = [(1, 5, None, "A", None, "pending", -1)]
    state = run._append(run.create_tables(None), "purchases", spark.createDataFrame(orphan, PURCHASES_SCHEMA), "test")
    with pytest.raises(OrphansAdded, match="purchases.order_id: 1 rows"):
        run.publish(state)
    assert run.wh.published() == {}


def test_reset_forgets_earlier_runs(spark):
    rows = {r["table_name"]: r for r in _dicts(reset_tables_job(spark, data_root("sf0.001")))}
    assert len(rows) == 8
    assert all(r["rows_before"] > 0 and r["rows_emptied"] == 0 and not r["exists_after"] for r in rows.values())


def test_a_run_after_a_reset_starts_over(spark, tmp_path):
    first = EtlRun(spark, data_root("sf0.001"), str(tmp_path), "run-1")
    once = first.results(first.run()).collect()
    first.reset_tables(drop=True)
    again = EtlRun(spark, data_root("sf0.001"), str(tmp_path), "run-1")
    assert not again.wh.is_published("run-1")
    assert sorted(map(tuple, again.results(again.run()).collect())) == sorted(map(tuple, once))
