"""The whole job: create tables, load new order files, normalise, restock and
process orders, publishing each run's tables together.

Each step reads the tables the previous step wrote, writes its own segments
and records itself durably as done.  A run that stops part way resumes at
its first unrecorded step with the same inputs and ``as_of``: finished steps
are not repeated, so no batch is loaded twice, no order visited twice and no
stock debited twice.  The run's tables become visible only when its publish
commit is written, after the last step; a failed run leaves the published
tables as they were.

The eight tables are staging, customers, products, orders, order_items,
stock, purchases and fulfilments; rejected feed lines go to quarantine.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.columns import norm_code, status_norm
from orderflow.operators.keys import count_orphans, max_id
from orderflow.operators.normalise import (
    all_products,
    catalogue,
    load_customers,
    load_order_items,
    load_orders,
    load_products,
    seed_stock,
)
from orderflow.operators.stock import add_units, counted_moves
from orderflow.plans.fulfilment import (
    DEFAULT_AS_OF,
    FulfilmentInputs,
    FulfilmentRun,
    adjust_stock_rows,
    apply_statuses,
    upsert_stock,
)
from orderflow.schemas import (
    CUSTOMERS_SCHEMA,
    FEED_COLUMNS,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    STOCK_SCHEMA,
    FULFILMENTS_SCHEMA,
    ORDER_ITEMS_SCHEMA,
    PURCHASES_SCHEMA,
    STAGING_SCHEMA,
)
from orderflow.session import in_parallel, scratch_path
from orderflow.sources import history
from orderflow.sources.feed import SEPARATOR, split_feed, validate_feed
from orderflow.sources.tables import read_table, table_path
from orderflow.sources.warehouse import Warehouse, split_path

ORDER = "source_order_id"
log = logging.getLogger(__name__)

STEPS = ["create_tables", "load_feed_files", "normalise_staging", "restock", "process_orders"]

# Tables the job keeps, and the input table each one starts from.
STARTS_FROM = {
    "staging": "feed_lines",
    "customers": "customer_master",
    "products": "product_master",
    "orders": "order_headers",
    "stock": "stock_levels",
}
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
SCHEMAS = {
    "staging": STAGING_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "stock": STOCK_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "fulfilments": FULFILMENTS_SCHEMA,
}
LOADS_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType())])
STARTS_EMPTY = {
    "loads": LOADS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "fulfilments": FULFILMENTS_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
}
AUDITED = ["staging", "customers", "products", "orders", "order_items", "stock", "purchases", "fulfilments"]
# Child table, its foreign key, the parent table.
FOREIGN_KEYS = [
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("stock", "product_id", "products"),
    ("purchases", "order_id", "orders"),
    ("purchases", "product_id", "products"),
    ("fulfilments", "order_id", "orders"),
]
ID_OF = {
    "stock": "stock_id",
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
    "purchases": "purchase_id",
    "fulfilments": "fulfilment_id",
}

# Run facts kept beside the table segments in a commit.
RESTOCKED_THROUGH = "@restocked_through"
FULFILMENT_START = "@fulfilment_start"
NORMALISED = "@normalised"


class StepFailed(RuntimeError):
    """Raised to stop a run at a chosen step (used to rehearse restarts)."""


class OrphansAdded(RuntimeError):
    """Raised instead of publishing rows whose foreign keys have no parent."""


class EtlRun:
    """One run of the whole job over an input folder, into a warehouse.

    ``order_files`` are the raw lines to load, as ``read_raw_files`` gives
    them; without it they come from the input table feed_files.  ``sep``
    separates their fields.  ``top_ups`` (stock id -> units) is added to stock
    before orders are served, in the order ``priority`` and under the stock
    test ``check`` (see ``order_queue`` and ``order_demand``).
    """

    steps = STEPS

    def __init__(
        self,
        spark: SparkSession,
        inputs_root: str,
        warehouse_root: str,
        run_id: str,
        as_of: dt.datetime = DEFAULT_AS_OF,
        apply_moves: bool = True,
        stop_after: str | None = None,
        stop_inside: str | None = None,
        order_files: DataFrame | None = None,
        sep: str = SEPARATOR,
        top_ups: dict[int, int] | None = None,
        priority: str = "customer",
        check: str = "summed",
        start: dict[str, list[str]] | None = None,
    ):
        self.spark = spark
        self.inputs_root = inputs_root
        self.wh = Warehouse(spark, warehouse_root)
        self.run_id = run_id
        self.as_of = as_of
        self.apply_moves = apply_moves
        self.stop_after = stop_after
        self.stop_inside = stop_inside
        self.order_files = order_files
        self.sep = sep
        self.top_ups = top_ups or {}
        self.priority = priority
        self.check = check
        self.start = start

    # Table access ------------------------------------------------------------

    def _read(self, state: dict, name: str) -> DataFrame:
        return self.wh.read(state.get(name, []), SCHEMAS.get(name, STARTS_EMPTY.get(name)))

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.inputs_root, name)

    def _append(self, state: dict, name: str, df: DataFrame, step: str, partition_by: str | None = None) -> dict:
        path = self.wh.write(df, name, self.run_id, step, partition_by)
        return {**state, name: state.get(name, []) + [path]}

    def _append_together(self, state: dict, step: str, **tables: Callable[[], DataFrame]) -> dict:
        """Append to several tables side by side; each is given as a function, because some start jobs of their own."""
        paths = in_parallel(self.spark, *[lambda n=n, rows=rows: self.wh.write(rows(), n, self.run_id, step) for n, rows in tables.items()])
        return {**state, **{n: state.get(n, []) + [path] for n, path in zip(tables, paths)}}

    def _replace(self, state: dict, name: str, df: DataFrame, step: str) -> dict:
        path = self.wh.write(df, name, self.run_id, step)
        return {**state, name: [path]}

    # Steps ---------------------------------------------------------------------

    def create_tables(self, state: dict | None) -> dict:
        """The published tables, or, on a first run, the input tables as they are.

        A run with a ``start`` begins from those tables instead.

        Input tables become the first segments by reference, without a copy.
        """
        published = self.wh.published() if self.start is None else self.start
        if published:
            return published
        start = {name: [table_path(self.inputs_root, src)] for name, src in STARTS_FROM.items()}
        start.update({name: [] for name in STARTS_EMPTY})
        return start

    def load_feed_files(self, state: dict) -> dict:
        """Append the valid lines of each unloaded raw file as one batch."""
        staging = self._read(state, "staging")
        # A file without a valid line leaves nothing in staging, so loads are kept as well.
        loaded = staging.select("batch_id").unionByName(self._read(state, "loads")).distinct()
        files = self._input("feed_files") if self.order_files is None else self.order_files
        raw = files.withColumn("batch_id", F.regexp_replace("file_name", r"\.csv$", ""))
        new_raw = raw.join(loaded, "batch_id", "left_anti")
        valid, rejects = split_feed(new_raw.drop("batch_id"), self.sep)
        lines = valid.select(
            F.regexp_replace("file_name", r"\.csv$", "").alias("batch_id"),
            *FEED_COLUMNS,
            F.lit(self.as_of.isoformat(sep=" ")).cast("timestamp_ntz").alias("loaded_at"),
        )
        step = "load_feed_files"
        state, others = in_parallel(
            self.spark,
            lambda: self._append(state, "staging", lines, step, partition_by="batch_id"),
            lambda: self._append_together(state, step, loads=lambda: new_raw.select("batch_id").distinct(), quarantine=lambda: rejects),
        )
        return {**state, "loads": others["loads"], "quarantine": others["quarantine"]}

    def normalise_staging(self, state: dict, batch_id: str | None = None) -> dict:
        """Append new customers, products, orders, items and stock rows.

        Only staging segments not normalised before are read, or of them only
        the batch ``batch_id``.  Normalising a batch again inserts nothing.
        """
        step = "normalise_staging"
        done = {split_path(p)[0] for p in state.get(NORMALISED, [])}
        staging = self.wh.read([p for p in state["staging"] if split_path(p)[0] not in done], STAGING_SCHEMA)
        if batch_id is None:
            state = {**state, NORMALISED: state["staging"]}
        else:
            staging = staging.where(F.col("batch_id") == batch_id)
        customers = self._read(state, "customers")
        products = self._read(state, "products")
        orders = self._read(state, "orders")
        stock = self._read(state, "stock")
        items = self._read(state, "order_items")

        def customers_then_orders() -> dict:
            added = self._append(state, "customers", load_customers(staging, customers).select(*customers.columns), step)
            new_customers = self.wh.read(added["customers"][-1:], CUSTOMERS_SCHEMA)
            return self._append(added, "orders", load_orders(staging, orders, customers, new_customers).select(*orders.columns), step)

        def products_then_stock() -> dict:
            added = self._append(state, "products", load_products(staging, products).select(*products.columns), step)
            new_products = self.wh.read(added["products"][-1:], PRODUCTS_SCHEMA)
            return self._append(added, "stock", seed_stock(all_products(products, new_products), stock).select(*stock.columns), step)

        with_orders, with_stock = in_parallel(self.spark, customers_then_orders, products_then_stock)
        state = {**with_orders, "products": with_stock["products"], "stock": with_stock["stock"]}
        new_products = self.wh.read(state["products"][-1:], PRODUCTS_SCHEMA)
        new_orders = self.wh.read(state["orders"][-1:], ORDERS_SCHEMA)
        cat = catalogue(products, new_products)
        return self._append(state, "order_items", load_order_items(staging, new_orders, cat, items), step)

    def restock(self, state: dict) -> dict:
        """Add the stock moves recorded since the last restock and before ``as_of``, and the run's top-ups."""
        step = "restock"
        stock = self._read(state, "stock")
        through = dt.datetime.fromisoformat(state[RESTOCKED_THROUGH][0]) if RESTOCKED_THROUGH in state else None
        # A run dated before an earlier one adds no moves, and none of those counted become countable again.
        mark = {RESTOCKED_THROUGH: [max(self.as_of, through or self.as_of).isoformat()]}
        if self.apply_moves:
            moves = self._input("stock_moves")
            if through:
                moves = moves.where(F.col("recorded_at") >= F.lit(through.isoformat(sep=" ")).cast("timestamp_ntz"))
            deltas = counted_moves(moves, self.as_of).select("sku", F.col("moved").alias("delta")).checkpoint(eager=True)
            stock = upsert_stock(stock, deltas, self._read(state, "products"))
        elif not self.top_ups:
            return {**state, **mark}
        if self.top_ups:
            stock = add_units(stock, self.top_ups)
        return {**self._replace(state, "stock", stock, step), **mark}

    def process_orders(self, state: dict) -> dict:
        """Serve unprocessed orders; replace stock and orders, append ledgers.

        Staging has to be normalised, so that every order, customer and
        product the run writes about has its row.
        """
        step = "process_orders"
        stock = self._read(state, "stock")
        orders = self._read(state, "orders")
        processed = orders.where(status_norm("status") == "processed").select(ORDER).distinct()
        inputs = FulfilmentInputs(
            staging=self._read(state, "staging").join(processed, ORDER, "left_anti"),
            products=self._read(state, "products"),
            stock=stock,
            headers=orders,
            customers=self._read(state, "customers"),
            moves=None,
            catalogue_complete=True,
        )
        run = FulfilmentRun(inputs, as_of=self.as_of, priority=self.priority, check=self.check)
        _, last_purchase, last_fulfilment = in_parallel(
            self.spark,
            lambda: run.decisions,
            lambda: max_id(self._read(state, "purchases"), "purchase_id"),
            lambda: max_id(self._read(state, "fulfilments"), "fulfilment_id"),
        )
        debits = run.closing_stock().select("sku", (-F.col("debited")).alias("delta")).where(F.col("delta") != 0)
        if self.stop_inside == step:
            self._replace(state, "stock", adjust_stock_rows(stock, debits), step)
            raise StepFailed(f"stopped inside {step}")
        statuses = apply_statuses(orders, run.decisions)
        order_ids = orders.where(F.col(ORDER).isNotNull()).groupBy(ORDER).agg(F.min("order_id").alias("order_id"))
        purchases = run.purchases(start_id=last_purchase + 1).join(order_ids, ORDER, "left")
        fulfilments = run.fulfilments(start_id=last_fulfilment + 1).join(order_ids, ORDER, "left")
        replaced = {**state, "stock": [], "orders": []}
        state = self._append_together(
            replaced,
            step,
            stock=lambda: adjust_stock_rows(stock, debits),
            orders=lambda: statuses.select(*orders.columns),
            purchases=lambda: purchases.select(*PURCHASES_SCHEMA.names),
            fulfilments=lambda: fulfilments.select(*FULFILMENTS_SCHEMA.names),
        )
        return {**state, FULFILMENT_START: [str(last_fulfilment + 1)]}

    def reset_tables(self, drop: bool = False) -> None:
        """Empty (or drop) the eight tables and the quarantine in one commit.

        After a drop the next run starts again from the input tables.
        """
        self.wh.reset(self.run_id, [*AUDITED, "quarantine", "loads"], drop=drop)

    # Publishing ----------------------------------------------------------------

    def _added_rows(self, before: dict, after: dict, name: str) -> DataFrame:
        """Rows of a table that were not in it before this run."""
        old = before.get(name, [])
        rows = self.wh.read([p for p in after[name] if p not in old], SCHEMAS[name])
        if set(old) <= set(after[name]):
            return rows
        return rows.join(self.wh.read(old, SCHEMAS[name]).select(ID_OF[name]), ID_OF[name], "left_anti")

    def orphans_added(self, before: dict, after: dict) -> DataFrame:
        """Per foreign key, the rows added since ``before`` whose key has no parent in ``after``."""
        return orphan_counts(self, lambda child: self._added_rows(before, after, child), after)

    def publish(self, state: dict) -> None:
        """Publish a run's tables together, unless it adds orphans."""
        broken = self.orphans_added(self.create_tables(None), state).where("orphans > 0").collect()
        if broken:
            raise OrphansAdded("; ".join(f"{r.child_table}.{r.fk_column}: {r.orphans} rows" for r in broken))
        self.wh.publish(self.run_id, state)

    # Driving -------------------------------------------------------------------

    def run(self) -> dict:
        """Run or resume every step, then publish; returns the final tables."""
        done, state = self.wh.run_progress(self.run_id)
        if self.wh.is_published(self.run_id):
            return state
        for step in self.steps:
            if step in done:
                continue
            started = time.time()
            state = getattr(self, step)(state)
            self.wh.record_step(self.run_id, step, state)
            log.info("run %s: %s done in %.1fs", self.run_id, step, time.time() - started)
            if self.stop_after == step:
                raise StepFailed(f"stopped after {step}")
        self.publish(state)
        return state

    def results(self, state: dict) -> DataFrame:
        """The run's decisions, read back from the fulfilments it appended."""
        start = int(state[FULFILMENT_START][0])
        ledger = self.wh.read(state["fulfilments"][-1:], FULFILMENTS_SCHEMA).where(F.col("fulfilment_id") >= start)
        return ledger.select(
            ORDER, (F.col("fulfilment_id") - F.lit(start - 1)).cast("bigint").alias("position"), "amount", "status"
        )


def merge_runs(wh: Warehouse) -> bool:
    """Store what all runs left in one piece for each table; every run stays readable by its id."""
    stored = {**SCHEMAS, **{name: STARTS_EMPTY[name] for name in ("loads", "quarantine")}}
    return history.merge_runs(wh, stored, {"orders": "order_id", "stock": "stock_id"}, {NORMALISED: "staging"})


def orphan_counts(run: EtlRun, child_rows, parents: dict) -> DataFrame:
    """Orphans per foreign key among ``child_rows(table)``, against ``parents``."""
    parts = [
        count_orphans(child_rows(child), fk, run._read(parents, parent), ID_OF[parent]).select(
            F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"), F.lit(parent).alias("parent_table"), "orphans"
        )
        for child, fk, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def run_audit(wh: Warehouse, before: dict, after: dict) -> DataFrame:
    """Rows before, inserted, changed and after, per table, for one run."""
    spark = wh.spark
    parts = []
    for name in AUDITED:
        b = wh.read(before.get(name, []), SCHEMAS[name])
        a = wh.read(after.get(name, []), SCHEMAS[name])
        if name == "stock":
            bs = _stock_sums(b)
            as_ = _stock_sums(a)
            joined = as_.join(bs.withColumnRenamed("q", "_old"), "sku", "left")
            row = joined.agg(
                F.sum(F.col("_old").isNull().cast("bigint")).alias("rows_inserted"),
                F.sum((F.col("_old").isNotNull() & ~F.col("q").eqNullSafe(F.col("_old"))).cast("bigint")).alias("rows_changed"),
                F.count(F.lit(1)).alias("rows_after"),
            ).withColumn("rows_before", F.lit(bs.count()))
        elif name == "staging":
            nb, na = b.count(), a.count()
            row = spark.createDataFrame([(nb, na - nb, 0, na)], "rows_before bigint, rows_inserted bigint, rows_changed bigint, rows_after bigint")
        else:
            key = ID_OF[name]
            cols = [c for c in a.columns if c != key and c in b.columns]
            old = b.select(key, F.struct(*cols).alias("_old"))
            joined = a.select(key, F.struct(*cols).alias("_new")).join(old, key, "left")
            row = joined.agg(
                F.sum(F.col("_old").isNull().cast("bigint")).alias("rows_inserted"),
                F.sum((F.col("_old").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old"))).cast("bigint")).alias("rows_changed"),
                F.count(F.lit(1)).alias("rows_after"),
            ).withColumn("rows_before", F.lit(b.count()))
        parts.append(
            row.select(
                F.lit(name).alias("table_name"),
                F.col("rows_before").cast("bigint"),
                F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
                F.coalesce("rows_changed", F.lit(0)).cast("bigint").alias("rows_changed"),
                F.col("rows_after").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stock_sums(stock: DataFrame) -> DataFrame:
    return (
        stock.where(F.col("sku").isNotNull())
        .groupBy(norm_code("sku").alias("sku"))
        .agg(F.sum(F.coalesce(F.col("quantity").cast("bigint"), F.lit(0))).alias("q"))
    )


# Jobs over a workload folder -----------------------------------------------------


def etl_run_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole job into a fresh warehouse; the run's decisions."""
    run = EtlRun(spark, root, scratch_path(spark, "warehouse"), run_id="run-1")
    return run.results(run.run())


def run_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows inserted and changed per table by one whole run."""
    run = EtlRun(spark, root, scratch_path(spark, "warehouse"), run_id="run-1")
    before = run.create_tables(None)
    after = run.run()
    return run_audit(run.wh, before, after)


def restart_after_failure_job(spark: SparkSession, root: str) -> DataFrame:
    """A run stopped inside its last step and resumed; its fulfilments ledger."""
    warehouse = scratch_path(spark, "warehouse")
    for stop_after, stop_inside in [("normalise_staging", None), (None, "process_orders")]:
        try:
            EtlRun(spark, root, warehouse, "run-1", stop_after=stop_after, stop_inside=stop_inside).run()
        except StepFailed:
            pass
    run = EtlRun(spark, root, warehouse, "run-1")
    state = run.run()
    return run._read(state, "fulfilments").drop("order_id")


def load_feed_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging after loading every new raw file as a batch (read back)."""
    run = EtlRun(spark, root, scratch_path(spark, "warehouse"), run_id="load-1")
    run.wh.publish(run.run_id, run.load_feed_files(run.create_tables(None)))
    return run._read(run.wh.published(), "staging").select(*[f.name for f in STAGING_SCHEMA.fields])


def validate_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw lines with their reason, as published in the quarantine table."""
    run = EtlRun(spark, root, scratch_path(spark, "warehouse"), run_id="validate-1")
    rejects = validate_feed(run._input("feed_files"))
    run.wh.publish(run.run_id, run._append(run.create_tables(None), "quarantine", rejects, "validate_feed"))
    return run._read(run.wh.published(), "quarantine")


def normalise_staging_job(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Rows the five normalisation loads insert, per table, once published."""
    run = EtlRun(spark, root, scratch_path(spark, "warehouse"), run_id="normalise-1")
    state = run.normalise_staging(run.create_tables(None), batch_id)
    run.wh.publish(run.run_id, state)
    loaded = ["customers", "products", "orders", "order_items", "stock"]
    rows = [(name, run.wh.read(state[name][-1:], SCHEMAS[name]).count()) for name in loaded]
    return spark.createDataFrame(rows, "table_name string, rows_inserted bigint")


def publish_fulfilment(run: EtlRun) -> dict:
    """One fulfilment run on the current tables: all of its tables, published together.

    Staging is normalised first, so the orders and purchases written name
    customers and products that are published with them.
    """
    state = run.normalise_staging(run.create_tables(None))
    state = run.process_orders(run.restock(state))
    run.publish(state)
    return run.wh.published()


def _fulfilment(spark: SparkSession, root: str, as_of: dt.datetime) -> tuple[EtlRun, dict]:
    run = EtlRun(spark, root, scratch_path(spark, "warehouse"), run_id="process-1", as_of=as_of)
    return run, publish_fulfilment(run)


def process_orders_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The decisions of one published fulfilment run on the input tables."""
    run, tables = _fulfilment(spark, root, as_of)
    return run.results(tables)


def processed_purchases_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The purchases ledger's rows for the orders a run processed."""
    run, tables = _fulfilment(spark, root, as_of)
    return run._read(tables, "purchases").where(F.col("status") == "processed").drop("order_id")


def pending_purchases_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The purchases ledger's rows for the orders a run left pending."""
    run, tables = _fulfilment(spark, root, as_of)
    return run._read(tables, "purchases").where(F.col("status") == "pending").drop("order_id")


def record_fulfilments_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The fulfilments ledger after one run."""
    run, tables = _fulfilment(spark, root, as_of)
    return run._read(tables, "fulfilments").drop("order_id")


def fulfilment_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The fulfilments ledger after two consecutive runs, exported as ';' text.

    The first run applies the stock moves recorded before 2025-01-01; the
    second, a day later, starts from the tables the first published and
    applies no further moves.  The ledger is exported to a ';'-separated file
    and read back from it.
    """
    warehouse = scratch_path(spark, "warehouse")
    for run_id, as_of, moves in [("day-1", dt.datetime(2025, 1, 1), True), ("day-2", dt.datetime(2025, 1, 2), False)]:
        run = EtlRun(spark, root, warehouse, run_id=run_id, as_of=as_of, apply_moves=moves)
        publish_fulfilment(run)
    ledger = run.wh.read(run.wh.published()["fulfilments"], FULFILMENTS_SCHEMA)
    export = f"{warehouse}/exports/fulfilments"
    ledger.write.option("header", True).option("sep", ";").csv(export)
    exported = spark.read.schema(FULFILMENTS_SCHEMA).option("header", True).option("sep", ";").csv(export)
    return exported.drop("order_id")


def publish_checked_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Per foreign key, the rows a checked run added, and the orphans before it and from it."""
    run = EtlRun(spark, root, scratch_path(spark, "warehouse"), run_id="run-1")
    before = run.create_tables(None)
    after = run.run()
    inherited = orphan_counts(run, lambda child: run._read(before, child), before)
    rows = run_audit(run.wh, before, after).withColumnRenamed("table_name", "child_table")
    return (
        inherited.withColumnRenamed("orphans", "orphans_before")
        .join(run.orphans_added(before, after).drop("parent_table"), ["child_table", "fk_column"])
        .join(rows, "child_table")
        .select(
            "child_table",
            "fk_column",
            "parent_table",
            F.col("rows_inserted").alias("rows_added"),
            "orphans_before",
            F.col("orphans").alias("orphans_added"),
        )
    )


def reset_tables_job(spark: SparkSession, root: str, drop: bool = True) -> DataFrame:
    """Empty, then drop, the tables of a published run: rows before and after, and what is left."""
    run = EtlRun(spark, root, scratch_path(spark, "warehouse"), run_id="run-1")
    full = run.run()
    # Stock is counted per SKU, as in the audit.
    before = {t: (_stock_sums(run._read(full, t)) if t == "stock" else run._read(full, t)).count() for t in AUDITED}
    run.reset_tables()
    emptied = {t: run._read(run.wh.published(), t).count() for t in AUDITED}
    if drop:
        run.reset_tables(drop=True)
    left = run.wh.published()
    rows = [(t, before[t], emptied[t], t in left) for t in AUDITED]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_emptied bigint, exists_after boolean")
