"""Reading the input tables of a workload folder.

A folder holds one Parquet table per name (``<root>/<name>.parquet``).  Reads
are lazy: Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = [
    "feed_lines",
    "feed_files",
    "customer_master",
    "product_master",
    "stock_levels",
    "stock_moves",
    "order_headers",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass
class Workload:
    """The tables one fulfilment run reads."""

    staging: DataFrame
    products: DataFrame
    stock: DataFrame
    moves: DataFrame
    headers: DataFrame
    customers: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Workload":
        return cls(
            staging=read_table(spark, root, "feed_lines"),
            products=read_table(spark, root, "product_master"),
            stock=read_table(spark, root, "stock_levels"),
            moves=read_table(spark, root, "stock_moves"),
            headers=read_table(spark, root, "order_headers"),
            customers=read_table(spark, root, "customer_master"),
        )
