"""A fulfilment run: conservation, ledgers and statuses on the workload tables."""

import pytest
from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.operators.stock import restock
from orderflow.plans.fulfilment import FulfilmentInputs, FulfilmentRun
from orderflow.sources.tables import Workload

from datadir import data_root


@pytest.fixture(scope="module")
def run(spark):
    w = Workload.load(spark, data_root("odd"))
    return FulfilmentRun(FulfilmentInputs.from_workload(w))


def test_visits_only_unprocessed_orders(run):
    visited = {r[0] for r in run.visited.select("source_order_id").collect()}
    done = {r[0] for r in run.processed_before.collect()}
    priced = {r[0] for r in run.totals.select("source_order_id").collect()}
    assert visited == priced - done


def test_positions_are_dense(run):
    positions = sorted(r[0] for r in run.visited.select("position").collect())
    assert positions == list(range(1, len(positions) + 1))


def test_stock_is_conserved_and_never_oversold(run):
    rows = run.closing_stock().collect()
    for r in rows:
        assert r["closing"] == r["opening"] - r["debited"]
        assert r["closing"] >= min(0, r["opening"])
    debited = sum(r["debited"] for r in rows)
    processed = run.demand.join(run.decisions.where(F.col("status") == "processed"), "source_order_id")
    assert debited == processed.agg(F.sum("debit")).first()[0]


def test_opening_is_restock_closing(run):
    w = run.inputs
    want = {r["sku"]: r["closing"] for r in restock(w.stock, w.moves).collect()}
    got = {r["sku"]: r["opening"] for r in run.opening.collect()}
    assert got == want


def test_one_ledger_row_per_visited_order(run):
    ledger = run.fulfilments()
    assert ledger.count() == run.visited.count()
    ids = sorted(r[0] for r in ledger.select("fulfilment_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_purchases_cover_every_priced_line_of_visited_orders(run):
    purchases = run.purchases()
    lines = run.lines.join(run.decisions, "source_order_id")
    assert purchases.count() == lines.count()
    assert purchases.select("purchase_id").distinct().count() == purchases.count()


def test_statuses_follow_the_run(run):
    statuses = run.order_statuses()
    decided = {r[0]: r[1] for r in run.decisions.collect()}
    for r in statuses.collect():
        if r["source_order_id"] in decided:
            assert r["status"] == decided[r["source_order_id"]]


def test_rerun_visits_every_priced_order(spark):
    root = data_root("sf0.001")
    rerun = jobs.process_orders_rerun_job(spark, root)
    priced = jobs.order_totals_job(spark, root)
    assert rerun.count() == priced.count()


def test_second_day_keeps_pending_orders_pending(spark):
    from orderflow.plans.etl import fulfilment_report_job

    ledger = fulfilment_report_job(spark, data_root("sf0.001"))
    rows = ledger.collect()
    second = [r for r in rows if str(r["fulfilment_date"]) == "2025-01-02"]
    first = [r for r in rows if str(r["fulfilment_date"]) == "2025-01-01"]
    assert second and all(r["status"] == "pending" for r in second)
    assert {r["source_order_id"] for r in second} == {r["source_order_id"] for r in first if r["status"] == "pending"}
    ids = sorted(r["fulfilment_id"] for r in rows)
    assert ids == list(range(1, len(rows) + 1))
    assert min(r["fulfilment_id"] for r in second) == len(first) + 1
