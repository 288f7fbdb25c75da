"""Moving a warehouse from customer codes to tax ids as customer key.

A shop that gives one person several codes holds several customers for one tax
id.  Here the stored ones become one row, and what staging holds beyond them is
loaded by tax id too.  Customers and order headers are published together, so no
reader sees an order of a customer that is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.normalise import customer_key, load_customers, load_orders
from orderflow.plans.etl import EtlRun
from orderflow.plans.merge import merge_rows, point_to_kept
from orderflow.session import scratch_path
from orderflow.sources.tables import read_table

TAX_ID = "tax_id"


def rekey_customers(run: EtlRun, staging: DataFrame) -> DataFrame:
    """One row per customer afterwards: tax digits, code, customers merged into it and its orders.

    Customers without a digit in their tax id stay as they are, and staging
    lines without one add nothing.
    """
    state = run.create_tables(None)
    merged = merge_rows(run._read(state, "customers"), "customer_id", customer_key(TAX_ID))
    removed = merged.removed.checkpoint(eager=True)
    headers = point_to_kept(run._read(state, "orders"), removed)
    new_customers = load_customers(staging, merged.kept, key=TAX_ID).checkpoint(eager=True)
    new_headers = load_orders(staging, headers, merged.kept, new_customers, key=TAX_ID)
    state = run._replace(state, "customers", merged.kept.unionByName(new_customers), "rekey_customers")
    state = run._replace(state, "orders", headers.unionByName(new_headers), "rekey_customers")
    run.wh.publish(run.run_id, state)

    absorbed = removed.groupBy(F.col("kept_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("merged"))
    orders = run._read(state, "orders").groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    customers = run._read(state, "customers").select("customer_id", customer_key(TAX_ID).alias("tax_digits"), "customer_code")
    return customers.join(absorbed, "customer_id", "left").join(orders, "customer_id", "left").fillna(0, ["merged", "orders"])


def rekey_customers_by_tax_id_job(spark: SparkSession, root: str) -> DataFrame:
    """The customers of a warehouse that has moved to tax ids as customer key."""
    run = EtlRun(spark, root, scratch_path(spark, "warehouse"), run_id="rekey-1")
    return rekey_customers(run, read_table(spark, root, "feed_lines"))
