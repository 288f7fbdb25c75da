"""Merging rows that earlier reloads stored twice.

Customers with one code, order headers with one feed order and stock rows with
one SKU become one row each, the one with the smallest id.  The three tables
are published together, with order headers pointing to the customers kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import is_filled, norm_code, status_norm
from orderflow.plans.etl import EtlRun
from orderflow.schemas import PROCESSED
from orderflow.session import scratch_path


@dataclass
class Merged:
    kept: DataFrame
    removed: DataFrame  # removed_id, kept_id


def merge_rows(table: DataFrame, id_col: str, key: Column, **combined: Column) -> Merged:
    """Keep the row with the smallest id of each key; null keys never match.

    ``combined`` names columns that take an aggregate over their group; every
    other column keeps the surviving row's own value.  Groups are formed by
    aggregation, and only keys held more than once take part in the join.
    """
    keyed = table.withColumn("_key", key)
    groups = (
        keyed.where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(
            F.min(id_col).alias("_kept"),
            F.count(F.lit(1)).alias("_rows"),
            *[value.alias(f"_new_{name}") for name, value in combined.items()],
        )
        .where("_rows > 1")
    )
    rows = keyed.join(groups, "_key", "left")
    gone = F.col("_kept").isNotNull() & (F.col("_kept") != F.col(id_col))
    values = [
        F.when(F.col("_kept").isNull(), F.col(c)).otherwise(F.col(f"_new_{c}")).cast(table.schema[c].dataType).alias(c)
        if c in combined
        else F.col(c)
        for c in table.columns
    ]
    return Merged(
        kept=rows.where(~gone).select(*values),
        removed=rows.where(gone).select(F.col(id_col).alias("removed_id"), F.col("_kept").alias("kept_id")),
    )


def _code_or_null(column: str) -> Column:
    return F.when(is_filled(column), norm_code(column))


def merge_customers(customers: DataFrame) -> Merged:
    return merge_rows(customers, "customer_id", _code_or_null("customer_code"))


def merge_stock(stock: DataFrame) -> Merged:
    """The kept row holds the units of all rows of its SKU."""
    return merge_rows(
        stock, "stock_id", _code_or_null("sku"), quantity=F.sum(F.coalesce(F.col("quantity"), F.lit(0)))
    )


def point_to_kept(orders: DataFrame, removed_customers: DataFrame) -> DataFrame:
    """Order headers with the customer kept in place of each one removed."""
    moved = removed_customers.select(F.col("removed_id").alias("customer_id"), F.col("kept_id").alias("_customer"))
    repointed = orders.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("_customer", "customer_id"))
    return repointed.select(*orders.columns)


def merge_orders(orders: DataFrame, removed_customers: DataFrame) -> Merged:
    """A feed order is processed when any of its headers is."""
    done = status_norm("status") == PROCESSED
    own = F.min_by("status", "order_id")
    status = F.when(F.max(F.coalesce(done, F.lit(False))), F.lit(PROCESSED)).otherwise(own)
    merged = merge_rows(orders, "order_id", F.col("source_order_id"), status=status)
    return Merged(kept=point_to_kept(merged.kept, removed_customers), removed=merged.removed)


def merge_duplicates(run: EtlRun) -> DataFrame:
    """Merge and publish the three tables; one row per row removed."""
    state = run.create_tables(None)
    customers = merge_customers(run._read(state, "customers"))
    merged = {
        "customer_master": ("customers", customers),
        "order_headers": ("orders", merge_orders(run._read(state, "orders"), customers.removed)),
        "stock_levels": ("stock", merge_stock(run._read(state, "stock"))),
    }
    removed = None
    for label, (table, result) in merged.items():
        state = run._replace(state, table, result.kept, "merge_duplicates")
        rows = result.removed.select(F.lit(label).alias("table_name"), "removed_id", "kept_id")
        removed = rows if removed is None else removed.unionByName(rows)
    run.wh.publish(run.run_id, state)
    return removed


def merge_duplicate_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers, order headers and stock rows merged into an earlier row of the same key."""
    return merge_duplicates(EtlRun(spark, root, scratch_path(spark, "warehouse"), run_id="merge-1"))
