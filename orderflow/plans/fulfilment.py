"""One fulfilment run: restock, price, serve orders, and derive the ledgers.

The run prices every order line, takes the opening balances from the stock
snapshot plus the stock moves recorded before ``as_of``, and serves the
orders that are not processed yet all-or-nothing in the chosen priority.
Everything the run writes (closing stock, order statuses, purchase and
fulfilment ledgers) is derived from one materialised decision table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import first_by, is_filled, norm_code, status_norm
from orderflow.operators.allocation import allocate_demand, balances_at_turn, order_demand
from orderflow.operators.keys import assign_ids, max_id
from orderflow.operators.normalise import (
    catalogue,
    load_customers,
    load_orders,
    load_products,
    stored_catalogue,
)
from orderflow.operators.pricing import first_purchase_dates, order_dates, order_lines, order_queue, order_totals
from orderflow.operators.stock import debit_stock, opening_balances, restock
from orderflow.session import in_parallel
from orderflow.sources.tables import Workload

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
ORDER = "source_order_id"


@dataclass
class FulfilmentInputs:
    staging: DataFrame
    products: DataFrame
    stock: DataFrame
    headers: DataFrame
    customers: DataFrame
    moves: DataFrame | None = None
    # Whether every SKU of the staging lines has a row in products already.
    catalogue_complete: bool = False

    @classmethod
    def from_workload(cls, w: Workload) -> "FulfilmentInputs":
        return cls(w.staging, w.products, w.stock, w.headers, w.customers, w.moves)


HEADER_COLUMNS = ["order_id", ORDER, "customer_id", "order_date", "payment_date", "shipping_service", "recipient_name", "status"]


def apply_statuses(headers: DataFrame, decisions: DataFrame) -> DataFrame:
    """Headers with the run's status on every header of a visited order."""
    return (
        headers.join(decisions.select(ORDER, F.col("status").alias("_new")), ORDER, "left")
        .withColumn("status", F.coalesce("_new", "status"))
        .select(*headers.columns)
    )


def adjust_stock_rows(stock: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add a per-SKU delta (``sku``, ``delta``) to each SKU's first stock row.

    The row with the smallest stock id of a normalised SKU takes the whole
    delta, so the SKU's summed balance moves by exactly that amount.
    """
    firsts = (
        stock.where(F.col("sku").isNotNull())
        .groupBy(norm_code("sku").alias("_sku"))
        .agg(F.min("stock_id").alias("stock_id"))
        .join(deltas.withColumnRenamed("sku", "_sku"), "_sku")
        .select("stock_id", "delta")
    )
    return (
        stock.join(firsts, "stock_id", "left")
        .withColumn(
            "quantity",
            F.when(F.col("delta").isNull(), F.col("quantity"))
            .otherwise(F.coalesce(F.col("quantity"), F.lit(0)) + F.col("delta"))
            .cast("bigint"),
        )
        .select(*stock.columns)
    )


def upsert_stock(stock: DataFrame, deltas: DataFrame, products: DataFrame) -> DataFrame:
    """Stock rows after adding ``deltas``; a SKU without a stock row gets one."""
    stocked = stock.where(F.col("sku").isNotNull()).select(norm_code("sku").alias("sku")).distinct()
    ids = stored_catalogue(products).where(is_filled("sku")).select("sku", "product_id")
    unstocked = deltas.join(stocked, "sku", "left_anti").join(ids, "sku", "left")
    new_rows = assign_ids(unstocked, ["sku"], start=max_id(stock, "stock_id") + 1, id_col="stock_id").select(
        "stock_id", "product_id", "sku", F.col("delta").cast("bigint").alias("quantity")
    )
    return adjust_stock_rows(stock, deltas).unionByName(new_rows.select(*stock.columns))


class FulfilmentRun:
    """The decisions of one run and everything derived from them.

    Attributes are computed on first use; the priced lines, the service
    queue and the decisions are checkpointed, so every ledger reads the same
    materialised decisions.
    """

    def __init__(
        self,
        inputs: FulfilmentInputs,
        as_of: dt.datetime = DEFAULT_AS_OF,
        priority: str = "customer",
        check: str = "summed",
        reprocess: bool = False,
    ):
        self.inputs = inputs
        self.as_of = as_of
        self.priority = priority
        self.check = check
        self.reprocess = reprocess

    # Inputs derived from the tables -------------------------------------

    @cached_property
    def new_products(self) -> DataFrame:
        return load_products(self.inputs.staging, self.inputs.products)

    @cached_property
    def sku_catalogue(self) -> DataFrame:
        if self.inputs.catalogue_complete:
            return stored_catalogue(self.inputs.products)
        return catalogue(self.inputs.products, self.new_products)

    @cached_property
    def lines(self) -> DataFrame:
        return order_lines(self.inputs.staging, self.sku_catalogue).checkpoint(eager=True)

    @cached_property
    def totals(self) -> DataFrame:
        return order_totals(self.lines)

    @cached_property
    def restocked(self) -> DataFrame:
        """Opening, moved and closing per SKU at ``as_of``."""
        if self.inputs.moves is None:
            return opening_balances(self.inputs.stock).select(
                "sku", "opening", F.lit(0).cast("bigint").alias("moved"), F.col("opening").alias("closing")
            )
        return restock(self.inputs.stock, self.inputs.moves, self.as_of)

    @cached_property
    def opening(self) -> DataFrame:
        """The balances the run starts from: restock's closing."""
        return self.restocked.select("sku", F.col("closing").alias("opening")).checkpoint(eager=True)

    @cached_property
    def processed_before(self) -> DataFrame:
        """Feed orders whose stored header already says processed."""
        h = self.inputs.headers
        return h.where(status_norm("status") == "processed").select(ORDER).distinct()

    # The decisions -------------------------------------------------------

    @cached_property
    def queue(self) -> DataFrame:
        """Visited orders with their place in the service sequence."""
        totals = self.totals
        if not self.reprocess:
            totals = totals.join(self.processed_before, ORDER, "left_anti")
        return order_queue(totals, self.priority)

    @cached_property
    def demand(self) -> DataFrame:
        return order_demand(self.lines, self.check).join(self.queue.select(ORDER), ORDER, "left_semi")

    @cached_property
    def _allocation(self):
        _, opening = in_parallel(self.inputs.staging.sparkSession, lambda: self.queue, lambda: self.opening)
        return allocate_demand(self.demand, self.queue, opening)

    @cached_property
    def decisions(self) -> DataFrame:
        """source_order_id, status for every visited order."""
        return self._allocation.decisions.checkpoint(eager=True)

    @property
    def rounds(self) -> int:
        return self._allocation.rounds

    @cached_property
    def visited(self) -> DataFrame:
        """One row per visited order: place, customer, amount and status."""
        return self.queue.join(self.decisions, ORDER).select(ORDER, "customer_code", "position", "amount", "status")

    # Outputs ---------------------------------------------------------------

    def results(self) -> DataFrame:
        return self.visited.select(ORDER, "position", "amount", "status")

    def closing_stock(self) -> DataFrame:
        """Opening, debited and closing per SKU of stock, moves or priced lines."""
        skus = self.restocked.select("sku").unionByName(self.lines.select("sku")).distinct()
        return debit_stock(self.opening, self.demand, self.decisions, skus)

    def new_headers(self) -> DataFrame:
        staging, customers = self.inputs.staging, self.inputs.customers
        new_customers = load_customers(staging, customers)
        return load_orders(staging, self.inputs.headers, customers, new_customers)

    def order_statuses(self) -> DataFrame:
        """Every header, stored and new, with the run's status where visited."""
        cols = HEADER_COLUMNS
        headers = self.inputs.headers.select(*cols).unionByName(self.new_headers().select(*cols))
        return apply_statuses(headers, self.decisions)

    def purchases(self, start_id: int = 1) -> DataFrame:
        """One purchase row per priced line of each visited order.

        Dated with the earliest purchase date among the order's staging
        lines.  Ids are unique and start at ``start_id``.
        """
        rows = (
            self.lines.join(self.decisions, ORDER)
            .join(first_purchase_dates(self.inputs.staging), ORDER, "left")
            .select(ORDER, "product_id", "sku", "quantity", "purchase_date", "status")
        )
        purchase_id = F.monotonically_increasing_id() + F.lit(start_id)
        return rows.select(purchase_id.alias("purchase_id"), ORDER, "product_id", "sku", "purchase_date", "status")

    def fulfilments(self, start_id: int = 1) -> DataFrame:
        """One ledger row per visited order, numbered in service order."""
        return self.visited.select(
            (F.col("position") + F.lit(start_id - 1)).cast("bigint").alias("fulfilment_id"),
            ORDER,
            "amount",
            "status",
            F.lit(self.as_of.date()).alias("fulfilment_date"),
        )

    # Reports on the decisions ---------------------------------------------

    def turn_balances(self) -> DataFrame:
        """Each (visited order, SKU) with the balance it met at its turn."""
        return balances_at_turn(self.demand, self.queue, self.opening, self.decisions)

    def order_dates(self) -> DataFrame:
        return order_dates(self.inputs.staging)


def order_service(staging: DataFrame) -> DataFrame:
    """Each order's shipping service, from its earliest loaded line."""
    return (
        staging.where(F.col(ORDER).isNotNull())
        .groupBy(ORDER)
        .agg(first_by(["loaded_at", "source_item_id", "shipping_service"], ["shipping_service"]).alias("_s"))
        .select(ORDER, status_norm("_s.v.shipping_service").alias("shipping_service"))
    )


def order_place(staging: DataFrame) -> DataFrame:
    """Each order's delivery place, from its earliest loaded line."""
    return (
        staging.where(F.col(ORDER).isNotNull())
        .groupBy(ORDER)
        .agg(first_by(["loaded_at", "source_item_id", "country", "state", "city"], ["country", "state", "city"]).alias("_s"))
        .select(
            ORDER,
            norm_code(F.col("_s.v.country")).alias("country"),
            norm_code(F.col("_s.v.state")).alias("state"),
            norm_code(F.col("_s.v.city")).alias("city"),
        )
    )
