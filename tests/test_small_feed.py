"""A small hand-worked feed through the whole job, twice, and raw-file edge cases.

All names, e-mails, tax ids and addresses below are made up for the test.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderflow.plans.etl import EtlRun
from orderflow.schemas import FEED_COLUMNS, STAGING_SCHEMA, STOCK_MOVES_SCHEMA
from orderflow.sources.feed import HEADER, read_feed, read_raw_files, validate_feed

# order, item, customer, purchase date, sku, quantity, price, address
LINES = [
    (1, 1, "CLI001", "2024-05-15", "LAPIS", 5, "1.50", "Rua das Flores, 10"),
    (2, 2, "CLI002", "2024-05-15", "CANETA", 2, "3.00", "Avenida Central, 200"),
    (2, 2, "CLI002", "2024-05-15", "BORRACHA", 1, "2.00", "Avenida Central, 200"),
    (3, 3, "CLI003", "2024-05-16", "LAPIS", 3, "1.50", "Travessa do Sol, 3"),
    (4, 4, "CLI004", "2024-05-17", "CANETA", 1, "3.00", "Praça da Sé, 44"),
    (5, 5, "CLI001", "2024-05-18", "CADERNO", 2, "5.00", "Rua Nova, 77"),
]
NAMES = {"CLI001": "José Antônio", "CLI002": "Maria Conceição", "CLI003": "Ana Lúcia", "CLI004": "Paulo César"}


def feed_line(o, item, code, date, sku, qty, price, address):
    fields = {
        "source_product_id": str(100 + len(sku)), "source_order_id": str(o), "source_item_id": str(item),
        "customer_code": code, "purchase_date": date, "payment_date": date, "email": f"{code.lower()}@example.com",
        "customer_name": NAMES[code], "tax_id": f"000.000.00{item}-00", "phone": "", "sku": sku,
        "product_name": sku.title(), "quantity": str(qty), "currency": "BRL", "price": price,
        "shipping_service": "Entrega Normal", "recipient_name": NAMES[code], "address1": address,
        "address2": "", "address3": "", "city": "São Paulo", "state": "SP", "postal_code": "01000-000",
        "country": "Brasil", "ioss_number": "",
    }
    return ";".join(fields[c] for c in FEED_COLUMNS)


def write_inputs(spark, root, files, moves):
    os.makedirs(root, exist_ok=True)
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate([HEADER + "\r"] + lines)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.mode("overwrite").parquet(f"{root}/feed_files.parquet")
    spark.createDataFrame([], STAGING_SCHEMA).write.mode("overwrite").parquet(f"{root}/feed_lines.parquet")
    spark.createDataFrame([], "customer_id bigint, customer_code string, customer_name string, tax_id string, email string, phone string, address1 string, address2 string, address3 string, city string, state string, postal_code string, country string, ioss_number string").write.mode("overwrite").parquet(f"{root}/customer_master.parquet")
    spark.createDataFrame([], "product_id bigint, product_name string, sku string, price decimal(10,2)").write.mode("overwrite").parquet(f"{root}/product_master.parquet")
    spark.createDataFrame([], "stock_id bigint, product_id bigint, sku string, quantity bigint").write.mode("overwrite").parquet(f"{root}/stock_levels.parquet")
    spark.createDataFrame([], "order_id bigint, source_order_id bigint, customer_id bigint, order_date date, payment_date date, shipping_service string, recipient_name string, status string").write.mode("overwrite").parquet(f"{root}/order_headers.parquet")
    spark.createDataFrame(moves, STOCK_MOVES_SCHEMA).write.mode("overwrite").parquet(f"{root}/stock_moves.parquet")


def receipt(move_id, sku, when):
    return (move_id, sku, 10, "receipt", "CD-1", when, when)


@pytest.fixture(scope="module")
def runs(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [feed_line(*l) for l in LINES]
    first_moves = [receipt(1, "LAPIS", dt.datetime(2024, 5, 20)), receipt(2, "CANETA", dt.datetime(2024, 5, 20))]
    write_inputs(spark, f"{base}/day1", {"pedidos_a.csv": lines}, first_moves)
    second_moves = first_moves + [receipt(3, "LAPIS", dt.datetime(2024, 6, 1, 12)), receipt(4, "CANETA", dt.datetime(2024, 6, 1, 12))]
    write_inputs(spark, f"{base}/day2", {"pedidos_a.csv": lines, "pedidos_a_again.csv": lines}, second_moves)
    warehouse = f"{base}/warehouse"
    one = EtlRun(spark, f"{base}/day1", warehouse, "day-1", as_of=dt.datetime(2024, 6, 1))
    s1 = one.run()
    two = EtlRun(spark, f"{base}/day2", warehouse, "day-2", as_of=dt.datetime(2024, 6, 2))
    s2 = two.run()
    return one, s1, two, s2


def _stock(run, state):
    return {r[0]: r[1] for r in run._read(state, "stock").groupBy("sku").agg(F.sum("quantity")).collect()}


def test_first_run(runs):
    one, s1, _, _ = runs
    got = {r["source_order_id"]: (r["status"], str(r["amount"])) for r in one.results(s1).collect()}
    assert got == {1: ("processed", "7.50"), 2: ("pending", "8.00"), 3: ("processed", "4.50"),
                   4: ("processed", "3.00"), 5: ("pending", "10.00")}
    assert _stock(one, s1) == {"LAPIS": 2, "CANETA": 9, "BORRACHA": 0, "CADERNO": 0}
    assert one._read(s1, "customers").count() == 4
    assert one._read(s1, "products").count() == 4
    assert one._read(s1, "orders").count() == 5
    assert one._read(s1, "order_items").count() == 6
    purchases = one._read(s1, "purchases")
    assert purchases.where(F.col("status") == "processed").count() == 3
    assert purchases.where(F.col("status") == "pending").count() == 3


def test_customer_keeps_first_address(runs):
    one, s1, _, _ = runs
    row = one._read(s1, "customers").where(F.col("customer_code") == "CLI001").first()
    assert row["address1"] == "Rua das Flores, 10"


def test_second_run_revisits_only_pending_orders(runs):
    _, _, two, s2 = runs
    got = {r["source_order_id"]: r["status"] for r in two.results(s2).collect()}
    assert got == {2: "pending", 5: "pending"}
    assert _stock(two, s2) == {"LAPIS": 12, "CANETA": 19, "BORRACHA": 0, "CADERNO": 0}
    assert two._read(s2, "staging").count() == 12
    assert two._read(s2, "fulfilments").count() == 7
    assert two._read(s2, "customers").count() == 4


def test_raw_file_edge_cases(spark):
    good = feed_line(*LINES[0])
    fields = good.split(";")

    def with_field(name, value):
        f = list(fields)
        f[FEED_COLUMNS.index(name)] = value
        return ";".join(f)

    cases = {
        "ok_crlf": good + "\r",
        "short": ";".join(fields[:24]),
        "long": good + ";x",
        "text_qty": with_field("quantity", "dois"),
        "bad_date": with_field("purchase_date", "2024-02-30"),
        "comma_price": with_field("price", "1,50"),
        "huge_price": with_field("price", "100000000.00"),
        "empty_qty": with_field("quantity", ""),
        "neg_qty": with_field("quantity", "-1"),
        "long_code": with_field("customer_code", "CLI0001"),
    }
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/f1.csv", "w", newline="") as fh:
        fh.write(HEADER + "\r\n" + "\n".join(cases.values()))  # no final newline
    with open(f"{folder}/f2.csv", "w", newline="") as fh:
        fh.write(HEADER + "\n")  # header only
    raw = read_raw_files(spark, folder)
    assert raw.where(F.col("file_name") == "f2.csv").count() == 1
    valid = read_feed(raw).collect()
    assert [r["line_no"] for r in valid] == [2]
    reasons = {r["line_no"]: r["reason"] for r in validate_feed(raw).collect()}
    names = list(cases)
    want = {
        "short": "field_count", "long": "field_count", "text_qty": "type", "bad_date": "type",
        "comma_price": "type", "huge_price": "type", "empty_qty": "quantity", "neg_qty": "quantity",
        "long_code": "length",
    }
    assert reasons == {names.index(k) + 2: v for k, v in want.items()}


def test_split_feed_equals_separate_reads(spark):
    from orderflow.sources.feed import split_feed
    from datadir import data_root

    raw = spark.read.parquet(f"{data_root('odd')}/feed_files.parquet")
    valid, rejects = split_feed(raw)
    key = ["file_name", "line_no"]
    assert sorted(tuple(r) for r in valid.select(*key).collect()) == sorted(tuple(r) for r in read_feed(raw).select(*key).collect())
    assert sorted(tuple(r) for r in rejects.collect()) == sorted(tuple(r) for r in validate_feed(raw).collect())
    lines = raw.where((F.col("line_no") > 1) & (F.regexp_replace("line", "\r$", "") != ""))
    assert valid.count() + rejects.where(F.col("reason") != "header").count() == lines.count()
