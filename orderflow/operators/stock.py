"""Stock balances: opening snapshot, recorded moves and debits.

SKUs compare trimmed and upper-cased.  A SKU with several stock rows has
their sum on hand (null quantities count as zero, negative ones are kept); a
SKU without rows has none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import is_filled, norm_code

MOVE_FIELDS = ["sku", "quantity", "reason", "warehouse", "moved_at", "recorded_at"]


def opening_balances(stock: DataFrame) -> DataFrame:
    """One row per normalised SKU of the stock table with its summed quantity."""
    return (
        stock.select(norm_code("sku").alias("sku"), F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("q"))
        .where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.sum("q").cast("bigint").alias("opening"))
    )


def distinct_moves(moves: DataFrame) -> DataFrame:
    """Moves that repeat an earlier one in every field but the id count once."""
    return moves.select(*MOVE_FIELDS).distinct()


def counted_moves(moves: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Net counted quantity per normalised SKU.

    A move counts when it was recorded before ``as_of`` (all moves when it is
    None) and names a SKU.  Deduplication and the per-SKU sum are both
    aggregations, so a SKU holding a large share of the moves combines
    map-side.
    """
    m = moves.where(is_filled("sku"))
    if as_of is not None:
        m = m.where(F.col("recorded_at") < F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    return (
        distinct_moves(m)
        .select(norm_code("sku").alias("sku"), F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("q"))
        .groupBy("sku")
        .agg(F.sum("q").cast("bigint").alias("moved"))
    )


def restock(stock: DataFrame, moves: DataFrame, as_of: dt.datetime | None = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Opening, moved and closing quantity per SKU found in either table."""
    opening = opening_balances(stock)
    moved = counted_moves(moves, as_of)
    seen_in_moves = (
        moves.select(norm_code("sku").alias("sku")).where(is_filled("sku")).distinct()
    )
    skus = opening.select("sku").unionByName(seen_in_moves).distinct()
    return (
        skus.join(opening, "sku", "left")
        .join(moved, "sku", "left")
        .select(
            "sku",
            F.coalesce("opening", F.lit(0)).cast("bigint").alias("opening"),
            F.coalesce("moved", F.lit(0)).cast("bigint").alias("moved"),
        )
        .withColumn("closing", F.col("opening") + F.col("moved"))
    )


def debit_stock(balances: DataFrame, demand: DataFrame, decisions: DataFrame, skus: DataFrame) -> DataFrame:
    """Closing stock per SKU after processed orders are debited.

    ``balances``: sku, opening.  ``demand``: one row per (order, SKU) with its
    ``debit``.  ``decisions``: source_order_id, status.  ``skus``: every SKU to
    report.
    """
    processed = decisions.where(F.col("status") == "processed").select("source_order_id")
    debited = (
        demand.join(processed, "source_order_id", "left_semi")
        .groupBy("sku")
        .agg(F.sum("debit").cast("bigint").alias("debited"))
    )
    return (
        skus.join(balances, "sku", "left")
        .join(debited, "sku", "left")
        .select(
            "sku",
            F.coalesce("opening", F.lit(0)).cast("bigint").alias("opening"),
            F.coalesce("debited", F.lit(0)).cast("bigint").alias("debited"),
        )
        .withColumn("closing", F.col("opening") - F.col("debited"))
    )


def add_units(stock: DataFrame, units: dict[int, int]) -> DataFrame:
    """Stock rows after adding ``units`` (stock id -> units); an id without a stock row adds nothing."""
    added = stock.sparkSession.createDataFrame(list(units.items()), "stock_id bigint, _added bigint")
    quantity = F.when(F.col("_added").isNull(), F.col("quantity")).otherwise(F.coalesce("quantity", F.lit(0)) + F.col("_added"))
    return stock.join(added, "stock_id", "left").withColumn("quantity", quantity).select(*stock.columns)


def balances_on_days(stock: DataFrame, moves: DataFrame, wanted: DataFrame) -> DataFrame:
    """The balance of each wanted (sku, day): the opening one plus all moves that happened up to that day.

    Moves and wanted days are first reduced to one row per SKU and day, so the
    running sum of a SKU spans as many rows as there are days, however many
    moves and orders it has.
    """
    happened = distinct_moves(moves.where(is_filled("sku"))).select(
        norm_code("sku").alias("sku"),
        F.col("moved_at").cast("date").alias("day"),
        F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("moved"),
    )
    days = wanted.select("sku", "day").distinct().withColumn("moved", F.lit(0).cast("bigint")).withColumn("wanted", F.lit(True))
    per_day = (
        happened.withColumn("wanted", F.lit(False)).unionByName(days).groupBy("sku", "day").agg(F.sum("moved").alias("moved"), F.max("wanted").alias("wanted"))
    )
    so_far = F.sum("moved").over(Window.partitionBy("sku").orderBy("day"))
    return (
        per_day.withColumn("_moved", so_far)
        .where("wanted")
        .join(opening_balances(stock), "sku", "left")
        .select("sku", "day", (F.coalesce("opening", F.lit(0)) + F.col("_moved")).alias("balance"))
    )


def availability_on_order_day(demand: DataFrame, order_dates: DataFrame, stock: DataFrame, moves: DataFrame) -> DataFrame:
    """Each order tested alone against what was on hand on its own day; an order without a date has no result.

    ``demand``: source_order_id, sku, need.  ``order_dates``: source_order_id, order_date.
    """
    rows = demand.join(order_dates, "source_order_id", "left").withColumnRenamed("order_date", "day")
    balances = balances_on_days(stock, moves, rows.where(F.col("day").isNotNull()))
    short = F.col("need") - F.col("balance")
    return (
        rows.join(balances, ["sku", "day"], "left")
        .groupBy("source_order_id")
        .agg(
            F.first("day").alias("order_date"),
            F.bool_and(short <= 0).alias("fits"),
            F.sum((short > 0).cast("int")).cast("int").alias("short_skus"),
            F.sum(F.greatest(short, F.lit(0))).cast("bigint").alias("_units"),
        )
        .withColumn("short_units", F.when(F.col("order_date").isNotNull(), F.col("_units")))
        .drop("_units")
    )
