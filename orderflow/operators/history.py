"""Per-customer address history as versioned periods.

A customer's lines are read in time order; a new version starts at every line
whose address differs from the line before.  Instead of one window over all
of a customer's lines (a guest-checkout code can hold a large share of the
feed), the lines are split by (customer, purchase day):

* inside a day a window finds the changes and numbers them;
* a per-(customer, day) summary, at most one row per day, carries the last
  address of the previous day and the count of earlier versions;
* the end of each version is the start of the next, found by an equi-join on
  (customer, version + 1) rather than a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import is_filled, norm_code

HISTORY_FIELDS = ["address1", "postal_code", "city", "state", "country"]


def customer_address_history(staging: DataFrame) -> DataFrame:
    addr = F.struct(*[F.col(c) for c in HISTORY_FIELDS])
    lines = (
        staging.where(is_filled("customer_code") & F.col("purchase_date").isNotNull())
        .select(
            norm_code("customer_code").alias("code"),
            F.col("purchase_date").alias("day"),
            "source_order_id",
            "source_item_id",
            *HISTORY_FIELDS,
        )
        .withColumn("addr", addr)
    )
    order = [
        F.col("source_order_id").asc_nulls_last(),
        F.col("source_item_id").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in HISTORY_FIELDS],
    ]
    in_day = Window.partitionBy("code", "day").orderBy(*order)
    # Sort key of a line inside its day, ascending with nulls last.
    key = F.struct(
        *[x for c in ["source_order_id", "source_item_id", *HISTORY_FIELDS] for x in (F.col(c).isNull(), F.col(c))]
    )
    lines = lines.withColumn("_key", key).withColumn("_prev", F.lag("addr").over(in_day))

    days = lines.groupBy("code", "day").agg(F.max(F.struct("_key", "addr")).alias("_last"))
    by_day = Window.partitionBy("code").orderBy("day")
    days = days.select("code", "day", F.lag(F.col("_last.addr")).over(by_day).alias("_prev_day"))

    flagged = lines.join(days, ["code", "day"]).withColumn(
        "_chg",
        F.when(
            F.col("_prev").isNull(),
            F.col("_prev_day").isNull() | ~F.col("_prev_day").eqNullSafe(F.col("addr")),
        ).otherwise(~F.col("_prev").eqNullSafe(F.col("addr"))),
    )
    starts = flagged.where(F.col("_chg"))

    per_day = starts.groupBy("code", "day").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select("code", "day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("code", "day").orderBy("_key")
    versions = (
        starts.join(per_day, ["code", "day"])
        .withColumn("version", (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .select("code", "version", *HISTORY_FIELDS, F.col("day").alias("valid_from"))
    )
    nexts = versions.select(
        "code", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    return versions.join(nexts, ["code", "version"], "left").select(
        F.col("code").alias("customer_code"),
        "version",
        *HISTORY_FIELDS,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
