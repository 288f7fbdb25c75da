"""Surrogate keys and integrity checks.

Parquet tables have no identity columns or key constraints, so ids are
assigned by the job and the constraints are checked as queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import norm_code


def assign_ids(
    df: DataFrame,
    order_by: list[str | Column],
    start: int = 1,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` densely from ``start`` in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique key).  The rows
    are range-partitioned on it, sorted inside each partition and tagged with
    their partition and place, then checkpointed so that the range bounds,
    which come from sampling, are fixed once for both uses below.  The
    per-partition counts (one row per partition, a bounded table) give the
    offsets, which are broadcast back.  No step pulls all rows into one task.
    The result reads only checkpointed data, so it is stable when reused.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_rid", 33))
        .withColumn("_local", F.col("_rid").bitwiseAND((1 << 33) - 1))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: safe to order without a partition key.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.lit(start).cast("bigint") + F.col("_offset") + F.col("_local"))
        .drop("_rid", "_part", "_local", "_offset")
    )


def max_id(df: DataFrame, column: str) -> int:
    """Largest id of a table, 0 when it is empty."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def distinct_sku_ids(staging: DataFrame, start: int = 1) -> DataFrame:
    """Dense ids for the distinct normalised non-blank SKUs of staging."""
    skus = (
        staging.select(norm_code("sku").alias("sku"))
        .where(F.col("sku") != "")
        .distinct()
    )
    return assign_ids(skus, ["sku"], start=start, id_col="id").select("sku", "id")


def duplicate_keys(df: DataFrame, table_name: str, key: str, primary: bool, normalise: bool = False) -> DataFrame:
    """Key values found on more than one row; for a primary key also nulls.

    The count combines map-side, so a value held by a third of the rows
    still aggregates in parallel.
    """
    k = norm_code(key) if normalise else F.col(key)
    counted = df.select(k.alias("_k")).groupBy("_k").agg(F.count(F.lit(1)).alias("rows"))
    cond = F.col("rows") > 1
    if primary:
        cond = cond | F.col("_k").isNull()
    else:
        cond = cond & F.col("_k").isNotNull()
    return counted.where(cond).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_name"),
        F.col("_k").cast("string").alias("key_value"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def count_orphans(child: DataFrame, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row, ``orphans``: child rows whose non-null foreign key has no parent.

    The child's rows are counted per key first, so a key that holds a large
    share of them reaches the join as one row.
    """
    held = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        held.join(parent.select(F.col(parent_key).alias("_fk")), "_fk", "left_anti")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans"))
    )


def orphan_rows(
    child: DataFrame,
    child_table: str,
    child_key: str,
    fk: str,
    parent: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent row."""
    parents = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return (
        child.where(F.col(fk).isNotNull())
        .join(parents, F.col(fk) == F.col("_pk"), "left_anti")
        .select(
            F.lit(child_table).alias("child_table"),
            F.col(child_key).cast("bigint").alias("child_id"),
            F.lit(fk).alias("fk_column"),
            F.col(fk).cast("bigint").alias("fk_value"),
        )
    )
