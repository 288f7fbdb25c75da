"""Normalising staging into customers, products, orders, items and stock.

Each load adds only what the target table does not hold yet, so running it
again over its own output adds nothing.  Survivorship ("which line supplies
the attributes") is a ``min`` over a struct key: it combines map-side, so a
customer or SKU that holds a large share of the feed is still aggregated in
parallel.  New surrogate ids continue after the table's largest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import digits_only, first_by, is_filled, norm_code, valid_code
from orderflow.operators.keys import assign_ids, max_id
from orderflow.schemas import CUSTOMER_ATTRIBUTES, TEXT_LIMITS


def customer_key(key: str = "customer_code") -> Column:
    """What tells customers apart: the normalised code or the tax id's digits; null where unusable."""
    if key == "customer_code":
        return F.when(valid_code("customer_code"), norm_code("customer_code"))
    if key == "tax_id":
        return F.when(digits_only("tax_id") != "", digits_only("tax_id"))
    raise ValueError(f"customers have no key {key!r}; use customer_code or tax_id")


def load_customers(staging: DataFrame, customers: DataFrame, key: str = "customer_code") -> DataFrame:
    """One new customer row per key in staging that ``customers`` lacks.

    The surviving line is the earliest purchase, then the lowest order and
    item id, then the smallest attribute values (nulls last throughout).  With
    ``key="tax_id"`` customers are told apart by the digits of their tax id,
    which are stored without punctuation, and the code is an attribute.
    """
    attributes = [c for c in ["customer_code", *CUSTOMER_ATTRIBUTES] if c != key]
    lines = staging.withColumn("_key", customer_key(key)).where(F.col("_key").isNotNull())
    order = ["purchase_date", "source_order_id", "source_item_id", *attributes]
    survivors = lines.groupBy("_key").agg(first_by(order, attributes).alias("_s"))
    known = customers.select(customer_key(key).alias("_key")).where(F.col("_key").isNotNull())
    new = survivors.join(known, "_key", "left_anti")
    base = max_id(customers, "customer_id")
    numbered = assign_ids(new, ["_key"], start=base + 1, id_col="customer_id")
    return numbered.select(
        "customer_id",
        *[F.col("_key" if c == key else f"_s.v.{c}").alias(c) for c in ["customer_code", *CUSTOMER_ATTRIBUTES]],
    )


def load_products(staging: DataFrame, products: DataFrame) -> DataFrame:
    """One new product row per SKU in staging that the catalogue lacks."""
    limit = TEXT_LIMITS["sku"]
    lines = staging.withColumn("_sku", norm_code("sku")).where(
        is_filled("_sku") & (F.char_length("_sku") <= limit)
    )
    survivors = lines.groupBy("_sku").agg(
        first_by(
            ["purchase_date", "source_order_id", "source_item_id", "price", "product_name"],
            ["product_name", "price"],
        ).alias("_s")
    )
    known = products.select(norm_code("sku").alias("_sku")).where(F.col("_sku").isNotNull())
    new = survivors.join(known, "_sku", "left_anti")
    base = max_id(products, "product_id")
    numbered = assign_ids(new, ["_sku"], start=base + 1, id_col="product_id")
    return numbered.select(
        "product_id",
        F.col("_s.v.product_name").alias("product_name"),
        F.col("_sku").alias("sku"),
        F.col("_s.v.price").cast("decimal(10,2)").alias("price"),
    )


def catalogue(products: DataFrame, new_products: DataFrame) -> DataFrame:
    """The price and product id used for each normalised SKU.

    A SKU held by the stored catalogue takes its row (the smallest product id
    when a SKU was stored twice); any other SKU takes its new product row.
    One row per SKU.
    """
    added = new_products.select("sku", "price", "product_id")
    return stored_catalogue(products).unionByName(added)


def stored_catalogue(products: DataFrame) -> DataFrame:
    """One row per normalised SKU of the stored catalogue (smallest product id)."""
    return (
        products.withColumn("_sku", norm_code("sku"))
        .where(F.col("_sku").isNotNull())
        .groupBy("_sku")
        .agg(F.min(F.struct("product_id", "price")).alias("_p"))
        .select(F.col("_sku").alias("sku"), F.col("_p.price").alias("price"), F.col("_p.product_id").alias("product_id"))
    )


def all_products(products: DataFrame, new_products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "sku", "price").unionByName(
        new_products.select("product_id", "product_name", "sku", "price")
    )


def resolve_customer_ids(customers: DataFrame, new_customers: DataFrame, key: str = "customer_code") -> DataFrame:
    """Each customer key's id, in columns ``key`` and customer_id: its smallest stored id, else its new id."""
    stored = (
        customers.select(customer_key(key).alias(key), "customer_id")
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("customer_id").alias("customer_id"))
    )
    return stored.unionByName(new_customers.select(key, "customer_id"))


def load_orders(
    staging: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    new_customers: DataFrame,
    key: str = "customer_code",
) -> DataFrame:
    """One new header per feed order id in staging that has no header yet.

    ``key`` says how customers are told apart, as in ``load_customers``.
    """
    lines = staging.withColumn("_key", customer_key(key)).where(F.col("source_order_id").isNotNull() & F.col("_key").isNotNull())
    per_order = lines.groupBy("source_order_id").agg(
        F.min("_key").alias("_key"),
        F.min("purchase_date").alias("order_date"),
        F.min("payment_date").alias("payment_date"),
        first_by(
            ["loaded_at", "source_item_id", "shipping_service", "recipient_name"],
            ["shipping_service", "recipient_name"],
        ).alias("_s"),
    )
    known = headers.select("source_order_id").where(F.col("source_order_id").isNotNull()).distinct()
    new = per_order.join(known, "source_order_id", "left_anti")
    ids = resolve_customer_ids(customers, new_customers, key).withColumnRenamed(key, "_key")
    resolved = new.join(ids, "_key", "left")
    base = max_id(headers, "order_id")
    numbered = assign_ids(resolved, ["source_order_id"], start=base + 1, id_col="order_id")
    return numbered.select(
        "order_id",
        "source_order_id",
        "customer_id",
        "order_date",
        "payment_date",
        F.col("_s.v.shipping_service").alias("shipping_service"),
        F.col("_s.v.recipient_name").alias("recipient_name"),
        F.lit(None).cast("string").alias("status"),
    )


def load_order_items(
    staging: DataFrame,
    new_orders: DataFrame,
    sku_catalogue: DataFrame,
    items: DataFrame | None = None,
) -> DataFrame:
    """One item per staging line of each newly headed order.

    Every line counts, repeats and reloads included, when its SKU resolves to
    a product and its quantity is at least 1.  Item ids are unique and above
    the largest earlier item id.
    """
    base = max_id(items, "item_id") if items is not None else 0
    lines = staging.where((F.col("quantity") >= 1) & F.col("source_order_id").isNotNull()).select(
        "source_order_id", norm_code("sku").alias("sku"), "quantity", "currency"
    )
    return (
        lines.join(new_orders.select("source_order_id", "order_id"), "source_order_id")
        .join(sku_catalogue.select("sku", "product_id"), "sku")
        .select(
            (F.lit(base + 1) + F.monotonically_increasing_id()).alias("item_id"),
            "order_id",
            "product_id",
            "quantity",
            "currency",
            "source_order_id",
            "sku",
        )
    )


def seed_stock(products: DataFrame, stock: DataFrame) -> DataFrame:
    """A zero stock row for every product whose SKU has no stock row."""
    stocked = stock.select(norm_code("sku").alias("sku")).where(F.col("sku").isNotNull()).distinct()
    missing = (
        products.select("product_id", norm_code("sku").alias("sku"))
        .where(F.col("sku").isNotNull())
        .join(stocked, "sku", "left_anti")
    )
    base = max_id(stock, "stock_id")
    numbered = assign_ids(missing, ["sku", "product_id"], start=base + 1, id_col="stock_id")
    return numbered.select("stock_id", "product_id", "sku", F.lit(0).cast("bigint").alias("quantity"))
