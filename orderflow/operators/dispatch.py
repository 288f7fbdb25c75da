"""Packing lists: what a fulfilment run sends, to whom and where."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import first_by, trimmed
from orderflow.operators.pricing import qualifying_lines
from orderflow.schemas import PROCESSED

ORDER = "source_order_id"
DELIVERY = [
    "shipping_service", "recipient_name", "address1", "address2", "address3", "city", "state", "postal_code", "country",
]
LIST = "packing_list"


def order_delivery(staging: DataFrame) -> DataFrame:
    """Each order's delivery fields, all from its first line: earliest loaded, then lowest item id, then smallest values."""
    lines = qualifying_lines(staging, ("loaded_at", "source_item_id", *DELIVERY))
    first = first_by(["loaded_at", "source_item_id", *DELIVERY], DELIVERY)
    return lines.groupBy(ORDER).agg(first.alias("_s")).select(ORDER, *[F.col(f"_s.v.{c}").alias(c) for c in DELIVERY])


def packing_rows(demand: DataFrame, decisions: DataFrame, staging: DataFrame) -> DataFrame:
    """One row per processed order and SKU with the units that were debited, and where they go."""
    sent = decisions.where(F.col("status") == PROCESSED).select(ORDER)
    units = demand.join(sent, ORDER, "left_semi").select(ORDER, "sku", F.col("debit").alias("units"))
    service = F.lower(trimmed("shipping_service"))
    return units.join(order_delivery(staging), ORDER).withColumn("shipping_service", service)


def write_packing_lists(rows: DataFrame, path: str) -> DataFrame:
    """Write one folder per shipping service below ``path`` and read all of them back.

    Orders without a service, and those with a blank one, have a folder each.
    """
    name = F.coalesce(F.concat(F.lit("service "), "shipping_service"), F.lit("no service"))
    rows.withColumn(LIST, name).write.partitionBy(LIST).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
