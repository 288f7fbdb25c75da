"""Pricing order lines and orders.

A staging line takes part in pricing when it names an order, a usable
customer code (non-blank, at most six characters once trimmed), a non-blank
SKU and a quantity of at least one.  Its value is the quantity times the
catalogue price of its SKU; the feed's own price and currency are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import is_filled, norm_code, valid_code
from orderflow.operators.keys import assign_ids

LINE_COLUMNS = ["source_order_id", "sku", "quantity", "customer_code", "price", "line_total", "product_id"]


def qualifying_lines(staging: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staging lines that take part in pricing, with normalised code and SKU.

    ``extra`` names further staging columns to carry along.
    """
    return staging.where(
        F.col("source_order_id").isNotNull()
        & valid_code("customer_code")
        & is_filled("sku")
        & (F.col("quantity") >= 1)
    ).select(
        "source_order_id",
        norm_code("sku").alias("sku"),
        "quantity",
        norm_code("customer_code").alias("customer_code"),
        *extra,
    )


def ordered_lines(staging: DataFrame) -> DataFrame:
    """The distinct (order, SKU, quantity) lines without their prices.

    Enough for anything that counts units or orders; without the join on the
    SKU, a SKU with a large share of all lines is combined before any shuffle.
    """
    return qualifying_lines(staging).select("source_order_id", "sku", "quantity").distinct()


def order_lines(staging: DataFrame, sku_catalogue: DataFrame, distinct: bool = True) -> DataFrame:
    """Priced order lines.

    An order's customer is the smallest code among its lines.  With
    ``distinct`` (the default) repeated and reloaded lines collapse, and so
    do two real lines of one order with equal SKU and quantity; the code is a
    function of the order and the price of the SKU, so removing duplicates on
    (order, SKU, quantity) before the joins gives the same rows while
    shuffling far less.
    """
    q = qualifying_lines(staging)
    if distinct:
        # One scan: the distinct (order, SKU, quantity) lines carry the smallest
        # code among their copies, and the order's code is the smallest of
        # those.  The window runs over distinct lines, at most one per SKU and
        # quantity of an order, so even an order with a huge share of the
        # feed's rows stays small here.
        base = q.groupBy("source_order_id", "sku", "quantity").agg(F.min("customer_code").alias("_code"))
        coded = base.withColumn("customer_code", F.min("_code").over(Window.partitionBy("source_order_id")))
    else:
        codes = q.groupBy("source_order_id").agg(F.min("customer_code").alias("customer_code"))
        coded = q.select("source_order_id", "sku", "quantity").join(codes, "source_order_id")
    return (
        coded.join(sku_catalogue.select("sku", "price", "product_id"), "sku", "left")
        .withColumn("line_total", (F.col("quantity") * F.col("price")).cast("decimal(10,2)"))
        .select(*LINE_COLUMNS)
    )


def price_lines(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Value already-resolved lines (quantity and unit price) and drop repeats.

    For feeds whose lines carry their own catalogue price and customer key.
    """
    # Dealt out first: few lines repeat, so a task that combined its own before
    # the shuffle would hold nearly all of them.
    lines = feed.repartition(*feed.columns).distinct() if distinct else feed
    return lines.withColumn("line_total", (F.col("quantity") * F.col("price")).cast("decimal(10,2)"))


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: its customer, line count, units and value."""
    return lines.groupBy("source_order_id").agg(
        F.min("customer_code").alias("customer_code"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast("decimal(20,2)").alias("amount"),
    )


def lines_by_value(lines: DataFrame) -> DataFrame:
    """Priced lines numbered by value, highest first.

    The position is a dense global id over a range-partitioned sort, so no
    single task holds all lines.
    """
    order = [
        F.col("line_total").desc_nulls_last(),
        F.col("source_order_id").asc(),
        F.col("sku").asc(),
        F.col("quantity").asc(),
    ]
    return assign_ids(lines, order, start=1, id_col="position").select(*LINE_COLUMNS, "position")


def priority_order(priority: str) -> list:
    """Sort order of the service sequence.

    ``customer`` serves by customer code, then feed order id; ``value``
    serves the most valuable orders first, then by feed order id.
    """
    if priority == "customer":
        return [F.col("customer_code").asc_nulls_last(), F.col("source_order_id").asc()]
    if priority == "value":
        return [F.col("amount").desc_nulls_last(), F.col("source_order_id").asc()]
    raise ValueError(f"unknown priority {priority!r}; use 'customer' or 'value'")


def order_queue(totals: DataFrame, priority: str = "customer") -> DataFrame:
    """Every priced order with its place 1..n in the service sequence."""
    places = totals.select("source_order_id", "customer_code", "amount")
    return assign_ids(places, priority_order(priority), start=1, id_col="position")


def order_dates(staging: DataFrame) -> DataFrame:
    """An order's date: the earliest purchase date of its priced lines."""
    return (
        staging.where(
            F.col("source_order_id").isNotNull()
            & valid_code("customer_code")
            & is_filled("sku")
            & (F.col("quantity") >= 1)
        )
        .groupBy("source_order_id")
        .agg(F.min("purchase_date").alias("order_date"))
    )


def first_purchase_dates(staging: DataFrame) -> DataFrame:
    """The earliest purchase date among all staging lines of each order."""
    return (
        staging.where(F.col("source_order_id").isNotNull())
        .groupBy("source_order_id")
        .agg(F.min("purchase_date").alias("purchase_date"))
    )


def rank_top(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    A top-k report: each partition keeps its own best ``k`` before one small
    final sort, so the global step only ever sees ``k`` rows per partition.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
