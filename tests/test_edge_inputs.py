"""Hand-worked rows for inputs that are easy to read wrongly. All values are made up for the tests."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from orderflow.functions.columns import norm_code
from orderflow.operators.components import connected_components
from orderflow.operators.dispatch import packing_rows, write_packing_lists
from orderflow.operators.identity import resolve_identities
from orderflow.operators.keys import orphan_rows
from orderflow.operators.normalise import load_order_items
from orderflow.operators.pricing import price_lines
from orderflow.operators.quality import customer_contact_issues, redelivered_batches, staging_profile
from orderflow.plans.etl import EtlRun, publish_fulfilment
from orderflow.schemas import FEED_COLUMNS, STAGING_SCHEMA
from orderflow.sources.feed import file_load_manifest, parse_lines

from datadir import data_root


def staged(spark, rows):
    """Staging rows from (batch, day, {column: value}); other columns are null."""
    names = [f.name for f in STAGING_SCHEMA.fields]
    full = [
        tuple({"batch_id": b, "loaded_at": dt.datetime(2024, 1, day), **values}.get(n) for n in names) for b, day, values in rows
    ]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_a_value_in_another_column_is_other_content(spark):
    rows = [("a", 1, {"address2": "Apto 1"}), ("b", 2, {"address3": "Apto 1"}), ("c", 3, {"address2": "Apto 1"})]
    got = [tuple(r) for r in redelivered_batches(staged(spark, rows)).collect()]
    assert got == [("c", "a", 1)]


def test_only_one_trailing_cr_is_removed(spark):
    fields = ["1", "2", "3", "C1"] + [""] * 21
    fields[FEED_COLUMNS.index("quantity")] = "5"
    last = ";".join(fields[:-1]) + ";BR1"
    broken = last.replace(";5;", ";5\r;")
    lines = [(2, last + "\r"), (3, last + "\r\r"), (4, broken)]
    raw = spark.createDataFrame([("f.csv", n, line) for n, line in lines], "file_name string, line_no int, line string")
    got = {r["line_no"]: (r["ioss_number"], r["reason"]) for r in parse_lines(raw).collect()}
    assert got == {2: ("BR1", None), 3: ("BR1\r", None), 4: ("BR1", "type")}


def test_codes_compare_without_any_white_space_at_their_ends(spark):
    df = spark.createDataFrame([("\tab-1 \r\n",), (" \t ",), (None,)], "sku string")
    assert [r[0] for r in df.select(norm_code("sku")).collect()] == ["AB-1", "", None]


def test_identical_files_name_the_smallest_other_file(spark):
    raw = spark.createDataFrame([(f"{n}.csv", 1, "header") for n in "cab"] + [("d.csv", 1, "other")], "file_name string, line_no int, line string")
    assert {r["file_name"]: r["same_as"] for r in file_load_manifest(raw).collect()} == {"a.csv": "b.csv", "b.csv": "a.csv", "c.csv": "a.csv", "d.csv": None}


def test_components_of_a_long_chain_a_star_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (None, 3), (300, 200), (300, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    want = {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 120)} | {200: 200, 300: 200}
    assert {r["node"]: r["component"] for r in found} == want and len(found) == len(want)


def test_codes_linked_through_a_chain_of_facts(spark):
    facts = [(f"C{i:02d}", f"t:{i}") for i in range(20)] + [(f"C{i + 1:02d}", f"t:{i}") for i in range(19)]
    codes = spark.createDataFrame([(f"C{i:02d}",) for i in range(20)] + [("Z",)], "code string")
    rows = resolve_identities(codes, spark.createDataFrame(facts, "code string, fact string")).collect()
    assert {(r["cluster"], r["size"]) for r in rows} == {("C00", 20), ("Z", 1)}


def test_a_published_run_names_only_rows_it_publishes(spark):
    run = EtlRun(spark, data_root("odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp"), "run-1")
    before = run.create_tables(None)
    tables = publish_fulfilment(run)

    def orphans(state):
        orders, customers = run._read(state, "orders"), run._read(state, "customers")
        return orphan_rows(orders, "orders", "order_id", "customer_id", customers, "customer_id").count()

    assert orphans(tables) == orphans(before)
    products = run._read(tables, "products").select("product_id")
    purchases = run._read(tables, "purchases")
    assert purchases.count() > 0
    assert purchases.where(F.col("product_id").isNotNull()).join(products, "product_id", "left_anti").count() == 0
    orders = run._read(tables, "orders").select("source_order_id")
    assert purchases.join(orders, "source_order_id", "left_anti").count() == 0


def test_blank_texts_and_tax_ids_with_a_line_break(spark):
    # Made-up lines: a tab is only white space, and a tax id must end with its last digit.
    contact = {"email": "a@b", "phone": "1"}
    staging = staged(
        spark,
        [
            ("b", 1, {"customer_code": "A1", "tax_id": "123.456.789-01\n", "city": "\t", **contact}),
            ("b", 1, {"customer_code": "A2", "tax_id": "123.456.789-01", "city": " \n", **contact}),
        ],
    )
    profile = {r["column_name"]: r["blanks"] for r in staging_profile(staging).collect()}
    assert profile["city"] == 2 and profile["tax_id"] == 0
    bad = {r["customer_code"]: r["bad_tax_id"] for r in customer_contact_issues(staging).collect()}
    assert bad == {"A1": True}


def test_packing_rows_by_hand(spark, tmp_path):
    # Made-up orders: the first loaded line gives the address, and every SKU of a processed order is sent.
    rows = [
        (2, 1, "a", {"shipping_service": " Fast ", "city": "Late"}),
        (1, 1, "b", {"shipping_service": " FAST", "city": "Early"}),
        (1, 2, "a", {}),
        (1, 3, "a", {"shipping_service": " "}),
        (1, 4, "a", {"shipping_service": "Fast"}),
    ]
    staging = staged(spark, [("b", day, {"source_order_id": o, "sku": sku, "quantity": 1, "customer_code": "C", **more}) for day, o, sku, more in rows])
    demand = spark.createDataFrame([(1, "A", 2, 3), (1, "B", 1, 1), (2, "A", 1, 1), (3, "A", 1, 1), (4, "A", 9, 9)], "source_order_id long, sku string, need long, debit long")
    decisions = spark.createDataFrame([(1, "processed"), (2, "processed"), (3, "processed"), (4, "pending")], "source_order_id long, status string")
    sent = packing_rows(demand, decisions, staging)
    lists = write_packing_lists(sent, str(tmp_path / "lists"))
    got = {(r["source_order_id"], r["sku"]): (r["units"], r["shipping_service"], r["city"]) for r in lists.collect()}
    assert got == {(1, "A"): (3, "fast", "Early"), (1, "B"): (1, "fast", "Early"), (2, "A"): (1, None, None), (3, "A"): (1, "", None)}
    assert len([p for p in (tmp_path / "lists").iterdir() if p.is_dir()]) == 3


def test_order_items_by_hand(spark):
    # Made-up lines: repeats count, while lines without a usable quantity, product or new order add nothing.
    rows = [(1, " a", 2, "BRL"), (1, "A ", 2, "brl"), (1, "b", 0, "BRL"), (1, "zz", 1, "BRL"), (2, "b", 5, None), (3, "a", 1, "BRL")]
    staging = staged(spark, [("b", 1, {"source_order_id": o, "sku": sku, "quantity": q, "currency": c}) for o, sku, q, c in rows])
    orders = spark.createDataFrame([(1, 11), (2, 12)], "source_order_id long, order_id long")
    skus = spark.createDataFrame([("A", 101), ("B", 102)], "sku string, product_id long")
    earlier = spark.createDataFrame([(7,)], "item_id long")
    items = load_order_items(staging, orders, skus, earlier).collect()
    got = sorted((r["order_id"], r["product_id"], r["quantity"], r["currency"] or "") for r in items)
    assert got == [(11, 101, 2, "BRL"), (11, 101, 2, "brl"), (12, 102, 5, "")]
    assert min(r["item_id"] for r in items) > 7 and len({r["item_id"] for r in items}) == 3


def test_priced_lines_are_dealt_out_before_repeats_are_removed(spark):
    rows = [(1, "A", 2, "1.50"), (1, "A", 2, "1.50"), (1, "A", 3, "1.50"), (None, None, 1, None), (None, None, 1, None)]
    feed = spark.createDataFrame(rows, "source_order_id long, sku string, quantity int, price string").withColumn("price", F.col("price").cast("decimal(10,2)"))
    priced = price_lines(feed)
    # No task may gather the lines it reads before the shuffle.
    before_shuffle = priced._jdf.queryExecution().executedPlan().toString().partition("Exchange")[2]
    assert before_shuffle and "Aggregate" not in before_shuffle
    assert sorted((r["quantity"], str(r["line_total"])) for r in priced.collect()) == [(1, "None"), (2, "3.00"), (3, "4.50")]
