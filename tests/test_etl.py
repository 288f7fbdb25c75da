"""The whole job: restartability, idempotent loads and the audit."""

import tempfile

from pyspark.sql import functions as F

from orderflow.plans.etl import SCHEMAS, EtlRun, StepFailed, run_audit

from datadir import data_root


def _sorted(df):
    return sorted((tuple((x is None, str(x)) for x in r) for r in df.collect()))


def test_restart_gives_the_uninterrupted_tables(spark):
    root = data_root("sf0.001")
    clean = EtlRun(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "run-1")
    clean_state = clean.run()
    for stop_after, stop_inside in [("load_feed_files", None), ("restock", None), (None, "process_orders")]:
        warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        try:
            EtlRun(spark, root, warehouse, "run-1", stop_after=stop_after, stop_inside=stop_inside).run()
        except StepFailed:
            pass
        resumed = EtlRun(spark, root, warehouse, "run-1")
        state = resumed.run()
        for table in ["staging", "orders", "stock", "fulfilments", "purchases", "customers", "products", "order_items"]:
            drop = ["loaded_at"] if table == "staging" else []
            a = resumed.wh.read(state[table]).drop(*drop)
            b = clean.wh.read(clean_state[table]).drop(*drop)
            if table == "purchases":
                a, b = a.drop("purchase_id"), b.drop("purchase_id")
            if table == "order_items":
                a, b = a.drop("item_id"), b.drop("item_id")
            assert _sorted(a) == _sorted(b), table


def test_failed_run_publishes_nothing(spark):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = EtlRun(spark, data_root("sf0.001"), warehouse, "run-1", stop_inside="process_orders")
    try:
        run.run()
    except StepFailed:
        pass
    assert run.wh.published() == {}


def test_loading_files_twice_adds_nothing(spark):
    root = data_root("sf0.001")
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = EtlRun(spark, root, warehouse, "load-1")
    once = run.load_feed_files(run.create_tables(None))
    twice = EtlRun(spark, root, warehouse, "load-2").load_feed_files(once)
    assert run._read(twice, "staging").count() == run._read(once, "staging").count()
    new = run._read(once, "staging").where(F.col("batch_id").startswith("pedidos_"))
    assert new.count() > 0


def test_second_normalisation_inserts_nothing(spark):
    root = data_root("sf0.001")
    run = EtlRun(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "n-1")
    state = run.normalise_staging(run.create_tables(None))
    again = EtlRun(spark, root, run.wh.root, "n-2")
    after = again.normalise_staging(state)
    for table in ["customers", "products", "orders", "order_items", "stock"]:
        assert len(after[table]) == len(state[table]) + 1
        assert again.wh.read(after[table][-1:], SCHEMAS[table]).count() == 0


def test_audit_counts(spark):
    root = data_root("sf0.001")
    run = EtlRun(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "run-1")
    before = run.create_tables(None)
    after = run.run()
    audit = {r["table_name"]: r for r in run_audit(run.wh, before, after).collect()}
    assert set(audit) == {"staging", "customers", "products", "orders", "order_items", "stock", "purchases", "fulfilments"}
    for r in audit.values():
        assert r["rows_after"] == r["rows_before"] + r["rows_inserted"]
    assert audit["fulfilments"]["rows_before"] == 0
    assert audit["orders"]["rows_changed"] > 0


def test_reset_empties_then_drop_starts_over(spark):
    root = data_root("sf0.001")
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = EtlRun(spark, root, warehouse, "r-1")
    state = run.create_tables(None)
    run.wh.publish("r-1", state)
    EtlRun(spark, root, warehouse, "r-2").reset_tables()
    emptied = EtlRun(spark, root, warehouse, "r-3")
    tables = emptied.create_tables(None)
    assert all(emptied._read(tables, t).count() == 0 for t in ["staging", "orders", "stock", "fulfilments"])
    EtlRun(spark, root, warehouse, "r-4").reset_tables(drop=True)
    fresh = EtlRun(spark, root, warehouse, "r-5")
    assert fresh._read(fresh.create_tables(None), "staging").count() > 0
