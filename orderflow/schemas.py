"""Column lists, types and text limits of the feed and the normalised tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 fields of one feed line, in file order.
FEED_COLUMNS = [
    "source_product_id",
    "source_order_id",
    "source_item_id",
    "customer_code",
    "purchase_date",
    "payment_date",
    "email",
    "customer_name",
    "tax_id",
    "phone",
    "sku",
    "product_name",
    "quantity",
    "currency",
    "price",
    "shipping_service",
    "recipient_name",
    "address1",
    "address2",
    "address3",
    "city",
    "state",
    "postal_code",
    "country",
    "ioss_number",
]

FEED_TYPES = {
    "source_product_id": T.LongType(),
    "source_order_id": T.LongType(),
    "source_item_id": T.LongType(),
    "purchase_date": T.DateType(),
    "payment_date": T.DateType(),
    "quantity": T.IntegerType(),
    "price": T.DecimalType(10, 2),
}

FEED_SCHEMA = T.StructType(
    [T.StructField(c, FEED_TYPES.get(c, T.StringType()), True) for c in FEED_COLUMNS]
)

# Staging adds the load's batch id in front and its load time at the end.
STAGING_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.StringType(), True)]
    + list(FEED_SCHEMA.fields)
    + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

# Declared character limits of the feed's text fields; every other text
# field holds at most 255 characters.
TEXT_LIMITS = {
    "customer_code": 6,
    "currency": 3,
    "tax_id": 14,
    "phone": 20,
    "postal_code": 20,
    "ioss_number": 20,
    "sku": 50,
    "city": 100,
    "state": 100,
    "country": 100,
}
DEFAULT_TEXT_LIMIT = 255


def text_limit(column: str) -> int:
    return TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT)


TEXT_COLUMNS = [c for c in FEED_COLUMNS if c not in FEED_TYPES]

CUSTOMER_ATTRIBUTES = [
    "customer_name",
    "tax_id",
    "email",
    "phone",
    "address1",
    "address2",
    "address3",
    "city",
    "state",
    "postal_code",
    "country",
    "ioss_number",
]

CUSTOMERS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType(), True), T.StructField("customer_code", T.StringType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in CUSTOMER_ATTRIBUTES]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("price", T.DecimalType(10, 2), True),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("source_order_id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("payment_date", T.DateType(), True),
        T.StructField("shipping_service", T.StringType(), True),
        T.StructField("recipient_name", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType(), True),
        T.StructField("order_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("source_order_id", T.LongType(), True),
        T.StructField("sku", T.StringType(), True),
    ]
)

STOCK_SCHEMA = T.StructType(
    [
        T.StructField("stock_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
    ]
)

STOCK_MOVES_SCHEMA = T.StructType(
    [
        T.StructField("move_id", T.LongType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("warehouse", T.StringType(), True),
        T.StructField("moved_at", T.TimestampNTZType(), True),
        T.StructField("recorded_at", T.TimestampNTZType(), True),
    ]
)

FULFILMENTS_SCHEMA = T.StructType(
    [
        T.StructField("fulfilment_id", T.LongType(), True),
        T.StructField("source_order_id", T.LongType(), True),
        T.StructField("amount", T.DecimalType(20, 2), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("fulfilment_date", T.DateType(), True),
        T.StructField("order_id", T.LongType(), True),
    ]
)

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType(), True),
        T.StructField("source_order_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("purchase_date", T.DateType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("order_id", T.LongType(), True),
    ]
)

# Order statuses written by a fulfilment run.
PROCESSED = "processed"
PENDING = "pending"
