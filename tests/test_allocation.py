"""Allocation against the sequential loop, hand-worked cases and invariants."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderflow import jobs, session
from orderflow.operators.allocation import (
    allocate,
    allocate_demand,
    check_availability,
    order_demand,
)
from orderflow.operators import pricing_sql

from compare import duck
from datadir import data_root
from sequential import serve

LINES_SCHEMA = "source_order_id bigint, sku string, quantity int, customer_code string, price decimal(10,2), line_total decimal(10,2), product_id bigint"


def make_lines(spark, orders):
    """orders: list of (order id, customer code, [(sku, qty), ...]) at price 1.00."""
    rows = []
    for o, code, items in orders:
        for sku, q in items:
            rows.append((o, sku, q, code, Decimal("1.00"), Decimal(q), 1))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def balances(spark, opening):
    return spark.createDataFrame(list(opening.items()), "sku string, opening bigint")


def statuses(df):
    return {r["source_order_id"]: r["status"] for r in df.collect()}


def run(spark, orders, opening, **kw):
    out, rounds = allocate(make_lines(spark, orders), balances(spark, opening), **kw)
    return statuses(out), rounds


def test_rejection_leaves_stock_for_later_orders(spark):
    orders = [(1, "C1", [("X", 6), ("Y", 2)]), (2, "C2", [("X", 7)]), (3, "C3", [("X", 4)]), (4, "C4", [("X", 3)])]
    got, _ = run(spark, orders, {"X": 10, "Y": 1})
    assert got == {1: "pending", 2: "processed", 3: "pending", 4: "processed"}


def test_priority_changes_the_winner(spark):
    orders = [(1, "C1", [("X", 2)]), (2, "C2", [("X", 5)])]
    assert run(spark, orders, {"X": 5}, priority="customer")[0] == {1: "processed", 2: "pending"}
    assert run(spark, orders, {"X": 5}, priority="value")[0] == {1: "pending", 2: "processed"}


def test_repeated_sku_summed_or_per_line(spark):
    orders = [(1, "C1", [("X", 3), ("X", 4)])]
    assert run(spark, orders, {"X": 5}, check="summed")[0] == {1: "pending"}
    assert run(spark, orders, {"X": 5}, check="per_line")[0] == {1: "processed"}


def test_missing_stock_row_counts_as_zero(spark):
    assert run(spark, [(1, "C1", [("X", 1)])], {"Y": 5})[0] == {1: "pending"}


def test_equal_balance_passes(spark):
    assert run(spark, [(1, "C1", [("X", 5)])], {"X": 5})[0] == {1: "processed"}


def test_dependency_chain(spark):
    n = 12
    orders = [(i, f"C{i:03d}", [(f"S{i:03d}", 1), (f"S{i + 1:03d}", 1)]) for i in range(1, n + 1)]
    opening = {f"S{i:03d}": 1 for i in range(1, n + 2)}
    got, rounds = run(spark, orders, opening)
    assert got == {i: ("processed" if i % 2 == 1 else "pending") for i in range(1, n + 1)}
    assert rounds > 1


def test_check_availability_does_not_consume(spark):
    lines = make_lines(spark, [(1, "C1", [("X", 3)]), (2, "C2", [("X", 3), ("Y", 1)])])
    got = {r["source_order_id"]: (r["fits"], r["short_skus"]) for r in check_availability(order_demand(lines), balances(spark, {"X": 3})).collect()}
    assert got == {1: (True, 0), 2: (False, 1)}


order_strategy = st.lists(
    st.tuples(
        st.sampled_from(["C1", "C2", "C3"]),
        st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.integers(1, 6)), min_size=1, max_size=3),
    ),
    min_size=1,
    max_size=14,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    order_strategy,
    st.dictionaries(st.sampled_from(["A", "B", "C", "D"]), st.integers(-2, 12)),
    st.sampled_from(["customer", "value"]),
    st.sampled_from(["summed", "per_line"]),
)
def test_matches_sequential_loop(spark, orders, opening, priority, check):
    numbered = [(i + 1, code, items) for i, (code, items) in enumerate(orders)]
    lines = make_lines(spark, numbered)
    # Tiny buckets force the two-level running sums on every SKU.
    out, _ = allocate(lines, balances(spark, opening), priority=priority, check=check, orders_per_bucket=2)
    want, _ = serve([r.asDict() for r in lines.collect()], opening, priority, check)
    assert statuses(out) == want


def _sequential_answer(root, priority, check):
    con = duck(root)
    res = con.execute(pricing_sql.ORDER_LINES)
    names = [d[0] for d in res.description]
    lines = [dict(zip(names, r)) for r in res.fetchall()]
    opening = dict(con.execute(pricing_sql.OPENING_BALANCES).fetchall())
    return serve(lines, opening, priority, check)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("priority,check,job", [
    ("customer", "summed", jobs.allocate_job),
    ("value", "summed", jobs.allocate_by_value_job),
    ("customer", "per_line", jobs.allocate_per_line_job),
])
def test_tables_match_sequential_loop(spark, scale, priority, check, job):
    root = data_root(scale)
    want, _ = _sequential_answer(root, priority, check)
    assert statuses(job(spark, root)) == want


def test_rows_kept_between_rounds_are_small(spark, tmp_path, monkeypatch):
    """Thirty thousand order lines take well under twenty bytes each in all that is stored."""
    monkeypatch.setattr(session, "checkpoint_root", lambda _: str(tmp_path))
    ids = spark.range(30_000)
    demand = ids.selectExpr("id DIV 3 AS source_order_id", "concat('S', id * 7919 % 1000) AS sku", "1L AS need", "1L AS debit")
    positions = spark.range(10_000).selectExpr("id AS source_order_id", "id + 1 AS position")
    opening = spark.range(1000).selectExpr("concat('S', id) AS sku", "15L AS opening")
    found = allocate_demand(demand, positions, opening).decisions
    assert found.count() == 10_000
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert 0 < stored < 20 * 30_000


def test_orders_that_compete_for_one_sku_are_settled_together(spark):
    """Each of these takes more than half of what the one before it left."""
    needs = [2**i + 1 for i in range(18, 1, -1)]
    orders = [(i, f"C{i:03d}", [("X", q)]) for i, q in enumerate([q for q in needs for _ in range(2)], 1)]
    opening = {"X": 2**19}
    for bucket in (100, 5):
        got, rounds = run(spark, orders, opening, orders_per_bucket=bucket)
        assert got == serve([r.asDict() for r in make_lines(spark, orders).collect()], opening, "customer", "summed")[0]
        assert rounds <= (3 if bucket == 100 else 9)
