"""Streaming jobs against batch computations of the same result."""

from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from orderflow.operators.stock import restock
from orderflow.schemas import FEED_COLUMNS, PRODUCTS_SCHEMA, STAGING_SCHEMA, STOCK_MOVES_SCHEMA, STOCK_SCHEMA
from orderflow.sources.tables import Workload, read_table
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming import streams

from datadir import data_root


def _rows(df, cols):
    return sorted((tuple((x is None, str(x)) for x in (r[c] for c in cols)) for r in df.collect()))


def test_dedup_stream_equals_batch_grouping(spark):
    root = data_root("sf0.001")
    got = streams.stream_staging_dedup_job(spark, root)
    s = read_table(spark, root, "feed_lines")
    want = s.groupBy(*FEED_COLUMNS).agg(
        F.min(F.struct("loaded_at", "batch_id")).alias("f"), F.count(F.lit(1)).alias("copies")
    ).select(
        "source_order_id", "source_item_id", "sku", "quantity",
        F.col("f.batch_id").alias("first_batch_id"), F.col("f.loaded_at").alias("first_loaded_at"), "copies",
    )
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_dedup_stream_combines_epochs_without_keeping_their_lines(spark, tmp_path):
    # Made-up lines: the second file repeats one of the first with an earlier arrival.
    landing, out, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "out", "checkpoint"))
    empty = {name: None for name in STAGING_SCHEMA.names}
    for number, lines in enumerate([[("A", 5), ("A", 5), ("B", 5)], [("A", 4), ("C", 6)]]):
        rows = [empty | {"batch_id": f"b{number}", "sku": sku, "loaded_at": datetime(2024, 4, day)} for sku, day in lines]
        spark.createDataFrame([tuple(r.values()) for r in rows], STAGING_SCHEMA).write.parquet(f"{landing}/file={number}")
        streams.dedup_staging_stream(spark, landing, out, checkpoint)
    got = {r["sku"]: (r["first_batch_id"], r["first_loaded_at"].day, r["copies"]) for r in streams.dedup_staging_result(spark, out).collect()}
    assert got == {"A": ("b1", 4, 3), "B": ("b0", 5, 1), "C": ("b1", 6, 1)}
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_replay_lands_month_by_month_and_rows_without_a_time_first(spark, tmp_path):
    days = [datetime(2024, 2, 1), datetime(2023, 12, 31), None, datetime(2024, 2, 29)]
    rows = spark.createDataFrame(list(enumerate(days)), "id int, at timestamp_ntz")
    landing, seen = f"{tmp_path}/landing", []
    landed = spark.read.schema("id int").option("recursiveFileLookup", True)
    streams.replay_by_month(rows, "at", landing, lambda: seen.append(sorted(r["id"] for r in landed.parquet(landing).collect())))
    assert seen == [[2], [1, 2], [0, 1, 2, 3]]


def _daily_demand_by_arrival(rows, days=7):
    """Arrival groups of equal loaded_at, in order; the watermark rule applied group by group."""
    groups = defaultdict(list)
    for r in rows:
        groups[r["loaded_at"]].append(r)
    seen_max = None
    out = defaultdict(lambda: [0, 0])
    for t in sorted(groups):
        mark = seen_max - timedelta(days=days) if seen_max is not None else None
        for r in groups[t]:
            pd = r["purchase_date"]
            if pd is not None and mark is not None and pd < mark:
                continue
            sku = (r["sku"] or "").strip(" ").upper()
            if not sku or pd is None or r["quantity"] is None or r["quantity"] < 1:
                continue
            out[(sku, pd)][0] += r["quantity"]
            out[(sku, pd)][1] += 1
        dates = [r["purchase_date"] for r in groups[t] if r["purchase_date"] is not None]
        if dates:
            seen_max = max([seen_max] + dates) if seen_max is not None else max(dates)
    return {k: tuple(v) for k, v in out.items()}


def test_daily_demand_stream_follows_arrival_watermark(spark):
    root = data_root("odd")
    got = {(r["sku"], r["purchase_date"]): (r["units"], r["lines"]) for r in streams.stream_daily_demand_job(spark, root).collect()}
    rows = read_table(spark, root, "feed_lines").select("sku", "purchase_date", "quantity", "loaded_at").collect()
    assert got == _daily_demand_by_arrival(rows)


def test_stock_balance_stream_equals_restock_without_cutoff(spark):
    root = data_root("odd")
    w = Workload.load(spark, root)
    got = {r["sku"]: (r["opening"], r["moved"], r["closing"]) for r in streams.stream_stock_balance_job(spark, root).collect()}
    want = {r["sku"]: (r["opening"], r["moved"], r["closing"]) for r in restock(w.stock, w.moves, None).collect()}
    assert got == want


def test_status_feed_publishes_each_change_once(spark):
    feed = streams.stream_order_status_feed_job(spark, data_root("sf0.001"))
    assert feed.count() == feed.select("source_order_id", "run_id").distinct().count()
    assert feed.where(F.col("status_before") == F.col("status_after")).count() == 0


def test_a_stock_move_recorded_weeks_late_still_counts(spark, tmp_path):
    # Made-up moves; each file arrives in a batch of its own, the last one recorded long before the others.
    stock = spark.createDataFrame([(1, 7, "X", 1)], STOCK_SCHEMA)
    products = spark.createDataFrame([(7, "x", "X", None)], PRODUCTS_SCHEMA)
    landing, warehouse, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "warehouse", "checkpoint"))
    for number, day in enumerate([20, 21, 5]):
        at = datetime(2024, 3, day)
        moves = [(number, "x", 5, "receipt", "W1", at, at), (10 + number, "new", number, "receipt", "W1", at, at)]
        spark.createDataFrame(moves, STOCK_MOVES_SCHEMA).write.parquet(f"{landing}/month={number}")
        streams.stock_balance_stream(spark, landing, stock, products, warehouse, checkpoint)
    got = sorted(tuple(r) for r in streams.stock_balance_result(spark, warehouse, stock).collect())
    assert got == [("NEW", 0, 3, 3), ("X", 1, 15, 16)]
    table = Warehouse(spark, warehouse)
    assert sorted(tuple(r) for r in table.read(table.published()["stock"]).collect()) == [(1, 7, "X", 16), (2, None, "NEW", 3)]


def test_an_arrival_group_split_over_micro_batches_keeps_its_watermark(spark, tmp_path):
    # Made-up lines: (arrival, purchase day).  The second arrival comes in two files; its second
    # file must be judged by the first arrival alone, not by the late date in its own first file.
    files = [[(1, 1)], [(2, 25)], [(2, 2)], [(3, 17), (3, 18)]]
    landing, out, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "out", "checkpoint"))
    empty = {name: None for name in STAGING_SCHEMA.names}
    for number, lines in enumerate(files):
        rows = [
            empty | {"loaded_at": datetime(2024, 4, hour), "purchase_date": date(2024, 3, day), "sku": "A", "quantity": 1}
            for hour, day in lines
        ]
        spark.createDataFrame([tuple(r.values()) for r in rows], STAGING_SCHEMA).write.parquet(f"{landing}/file={number}")
        streams.daily_demand_stream(spark, landing, out, checkpoint)
    assert {r["purchase_date"].day for r in streams.daily_demand_result(spark, out).collect()} == {1, 25, 2, 18}
    assert [r["watermark"] for r in streams.dropped_late_lines(spark, out).collect()] == [date(2024, 3, 18)]
