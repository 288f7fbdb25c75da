"""Data-quality checks over staging, stock and stock moves.

These are the questions a data team asks of a dirty marketplace feed before
trusting it: repeated and redelivered lines, late arrivals, customers and
orders that disagree with themselves, prices that drift, stock rows that
collide.  Each is a grouping or a keyed join; groups are combined map-side,
so a hot SKU or guest-checkout code does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import digits_only, first_by, is_filled, norm_code, nulls_last_key, trimmed
from orderflow.schemas import CUSTOMER_ATTRIBUTES, FEED_COLUMNS, FEED_TYPES, STAGING_SCHEMA, text_limit

ORDER = "source_order_id"
MOVE_FIELDS = ["sku", "quantity", "reason", "warehouse", "moved_at", "recorded_at"]


def staging_profile(staging: DataFrame) -> DataFrame:
    """Per feed column: nulls, blank strings, over-limit strings, distinct values."""
    aggs = []
    for c in FEED_COLUMNS:
        is_text = c not in FEED_TYPES
        aggs.append(F.sum(F.col(c).isNull().cast("bigint")).alias(f"{c}__nulls"))
        if is_text:
            aggs.append(F.sum((trimmed(c) == "").cast("bigint")).alias(f"{c}__blanks"))
            aggs.append(F.sum((F.char_length(c) > text_limit(c)).cast("bigint")).alias(f"{c}__over"))
    counts = staging.agg(*aggs)
    rows = []
    for c in FEED_COLUMNS:
        is_text = c not in FEED_TYPES
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.coalesce(F.col(f"{c}__nulls"), F.lit(0)).alias("nulls"),
                (F.coalesce(F.col(f"{c}__blanks"), F.lit(0)) if is_text else F.lit(0).cast("bigint")).alias("blanks"),
                (F.coalesce(F.col(f"{c}__over"), F.lit(0)) if is_text else F.lit(0).cast("bigint")).alias("over_limit"),
            )
        )
    per_column = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    # Exact distinct counts: one (column, value) pair per distinct stored value.
    pairs = staging.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in FEED_COLUMNS])
        ).alias("p")
    ).select("p.*")
    distinct = (
        pairs.where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return per_column.join(distinct, "column_name", "left").select(
        "column_name",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("blanks").cast("bigint").alias("blanks"),
        F.col("over_limit").cast("bigint").alias("over_limit"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def duplicate_staging_lines(staging: DataFrame) -> DataFrame:
    """Staging rows that occur more than once, equal in every column."""
    cols = [f.name for f in STAGING_SCHEMA.fields]
    return (
        staging.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("batch_id", ORDER, "source_item_id", "sku", "copies")
    )


def redelivered_batches(staging: DataFrame) -> DataFrame:
    """Batches whose set of distinct lines equals an earlier batch's.

    A batch's content is fingerprinted by its distinct-line count and two
    independent 64-bit hashes XOR-ed over its distinct lines, so batches are
    compared without ever gathering their lines.  Among batches with one
    fingerprint the earliest (by first load time, then id) is the original.
    """
    lines = staging.select("batch_id", "loaded_at", *FEED_COLUMNS)
    distinct_lines = lines.select("batch_id", *FEED_COLUMNS).distinct()
    # Hashes skip nulls, so each field also says whether it is null; a leading
    # constant makes the two hashes independent from the first field on.
    marks = [F.col(c).isNull() for c in FEED_COLUMNS]
    h1 = F.xxhash64(F.lit("content-a"), *FEED_COLUMNS, *marks)
    h2 = F.xxhash64(F.lit("content-b"), *marks, *FEED_COLUMNS)
    prints = distinct_lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.bit_xor(h1).alias("_h1"),
        F.bit_xor(h2).alias("_h2"),
    )
    firsts = lines.groupBy("batch_id").agg(F.min("loaded_at").alias("_first"))
    batches = prints.join(firsts, "batch_id")
    same = Window.partitionBy("line_count", "_h1", "_h2").orderBy(
        F.col("_first").asc_nulls_last(), F.col("batch_id").asc()
    )
    return (
        batches.withColumn("original_batch_id", F.first("batch_id").over(same))
        .where(F.col("original_batch_id") != F.col("batch_id"))
        .select("batch_id", "original_batch_id", F.col("line_count").cast("bigint"))
    )


def late_lines(staging: DataFrame, days: int = 2) -> DataFrame:
    """Staging rows loaded more than ``days`` days after purchase."""
    late = F.datediff(F.to_date("loaded_at"), F.col("purchase_date"))
    return (
        staging.where(F.col("purchase_date").isNotNull())
        .withColumn("days_late", late.cast("int"))
        .where(F.col("days_late") > days)
        .select("batch_id", ORDER, "source_item_id", "purchase_date", "loaded_at", "days_late")
    )


def customers_by_tax_id(staging: DataFrame, customers: DataFrame) -> DataFrame:
    """Tax ids (digits only) held by two or more distinct customer codes."""
    def pairs(df):
        return df.select(
            digits_only("tax_id").alias("tax_digits"), norm_code("customer_code").alias("code")
        ).where((F.col("tax_digits") != "") & (F.col("code") != ""))

    distinct = pairs(staging).unionByName(pairs(customers)).distinct()
    return (
        distinct.groupBy("tax_digits")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .withColumn("n_codes", F.size("codes").cast("int"))
        .where(F.col("n_codes") >= 2)
    )


ADDRESS_FIELDS = ["address1", "address2", "address3", "city", "state", "postal_code", "country"]


def customer_address_variants(staging: DataFrame) -> DataFrame:
    """Distinct delivery addresses per code, and the one the customer row keeps."""
    lines = staging.where(is_filled("customer_code")).withColumn("_code", norm_code("customer_code"))
    n_addresses = (
        lines.groupBy("_code", *ADDRESS_FIELDS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_code")
        .agg(F.count(F.lit(1)).alias("n_addresses"))
    )
    kept = lines.groupBy("_code").agg(
        first_by(
            ["purchase_date", ORDER, "source_item_id", *CUSTOMER_ATTRIBUTES],
            ["address1", "postal_code"],
        ).alias("_s")
    )
    return n_addresses.join(kept, "_code").select(
        F.col("_code").alias("customer_code"),
        "n_addresses",
        F.col("_s.v.address1").alias("kept_address1"),
        F.col("_s.v.postal_code").alias("kept_postal_code"),
    )


def stock_duplicate_skus(stock: DataFrame) -> DataFrame:
    return (
        stock.where(is_filled("sku"))
        .groupBy(norm_code("sku").alias("sku"))
        .agg(
            F.sort_array(F.collect_list("stock_id")).alias("stock_ids"),
            F.sum(F.coalesce(F.col("quantity").cast("bigint"), F.lit(0))).cast("bigint").alias("total_quantity"),
            F.bool_or(F.col("quantity").isNull()).alias("has_null_quantity"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .where(F.col("_rows") >= 2)
        .drop("_rows")
    )


def unstocked_skus(lines: DataFrame, stock: DataFrame) -> DataFrame:
    stocked = stock.select(norm_code("sku").alias("sku")).where(F.col("sku").isNotNull()).distinct()
    per_sku = lines.groupBy("sku").agg(
        F.countDistinct(ORDER).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    return per_sku.join(stocked, "sku", "left_anti")


def order_customer_conflicts(staging: DataFrame) -> DataFrame:
    lines = staging.where(F.col(ORDER).isNotNull() & is_filled("customer_code")).select(
        ORDER, norm_code("customer_code").alias("code")
    )
    per_code = lines.groupBy(ORDER, "code").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_code.groupBy(ORDER)
        .agg(
            F.sort_array(F.collect_list("code")).alias("codes"),
            F.sum("_n").cast("bigint").alias("lines"),
        )
        .where(F.size("codes") >= 2)
    )


def sku_price_changes(staging: DataFrame) -> DataFrame:
    lines = staging.where(is_filled("sku") & F.col("price").isNotNull()).withColumn("_sku", norm_code("sku"))
    # Latest line: purchase date and order id descending (nulls last), then price descending.
    last_key = F.struct(
        F.col("purchase_date").isNotNull(),
        F.col("purchase_date"),
        F.col(ORDER).isNotNull(),
        F.col(ORDER),
        F.col("price"),
    )
    per_price = lines.groupBy("_sku", "price").agg(
        F.min(nulls_last_key("purchase_date", ORDER)).alias("_first"),
        F.max(last_key).alias("_last"),
    )
    return per_price.groupBy("_sku").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(F.struct(F.col("_first"), F.col("price"))).alias("_f"),
        F.max(F.struct(F.col("_last"), F.col("price"))).alias("_l"),
    ).select(
        F.col("_sku").alias("sku"),
        "n_prices",
        "min_price",
        "max_price",
        F.col("_f.price").alias("first_price"),
        F.col("_l.price").alias("last_price"),
    )


def price_mismatch_lines(staging: DataFrame, sku_catalogue: DataFrame) -> DataFrame:
    """Feed lines whose own price differs from the catalogue price."""
    priced = sku_catalogue.where(F.col("price").isNotNull()).select(
        "sku", F.col("price").alias("catalogue_price")
    )
    # One row per SKU and price before the join, so a hot SKU stays small.
    lines = (
        staging.where(F.col("price").isNotNull())
        .groupBy(norm_code("sku").alias("sku"), "price")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("quantity"))
        .join(priced, "sku")
    )
    differs = F.col("price") != F.col("catalogue_price")
    gap = F.when(differs, F.col("quantity") * (F.col("price") - F.col("catalogue_price")))
    return (
        lines.groupBy("sku", "catalogue_price")
        .agg(
            F.sum(F.when(differs, F.col("n")).otherwise(0)).alias("lines_differing"),
            F.sum("n").alias("lines_total"),
            F.sum(gap).cast("decimal(22,2)").alias("value_gap"),
        )
        .where(F.col("lines_differing") > 0)
        .select("sku", "catalogue_price", "lines_differing", "lines_total", "value_gap")
    )


def late_stock_moves(moves: DataFrame, hours: int = 24) -> DataFrame:
    micros = F.timestamp_diff("MICROSECOND", F.col("moved_at"), F.col("recorded_at"))
    return moves.where(micros > F.lit(hours * 3600 * 1_000_000)).select(
        "move_id",
        "sku",
        "quantity",
        "moved_at",
        "recorded_at",
        F.floor(micros / F.lit(3600 * 1_000_000)).cast("bigint").alias("hours_late"),
    )


def duplicate_stock_moves(moves: DataFrame) -> DataFrame:
    """Moves equal to one with a smaller id in every field but the id."""
    firsts = moves.groupBy(*MOVE_FIELDS).agg(F.min("move_id").alias("original_move_id"))
    cond = [moves[c].eqNullSafe(firsts[c]) for c in MOVE_FIELDS]
    return (
        moves.join(firsts, cond)
        .where(moves["move_id"] > F.col("original_move_id"))
        .select(moves["move_id"], "original_move_id")
    )


def stock_move_daily_balance(moves: DataFrame) -> DataFrame:
    """Net daily movement per SKU and its running total.

    Moves are first reduced to one row per (SKU, day), so the running-sum
    window sees at most one row per day of each SKU however hot it is.
    """
    m = (
        moves.where(is_filled("sku"))
        .select(*MOVE_FIELDS)
        .distinct()
        .select(
            norm_code("sku").alias("sku"),
            F.to_date("moved_at").alias("day"),
            F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("q"),
        )
    )
    daily = m.groupBy("sku", "day").agg(
        F.sum("q").cast("bigint").alias("net"),
        F.sum(F.when(F.col("q") > 0, F.col("q")).otherwise(F.lit(0))).cast("bigint").alias("receipts"),
    )
    running = Window.partitionBy("sku").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running", F.sum("net").over(running).cast("bigint"))


def currency_mix(staging: DataFrame) -> DataFrame:
    return staging.groupBy(norm_code("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(ORDER).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
    )


def customer_contact_issues(staging: DataFrame) -> DataFrame:
    email = F.col("email")
    at_signs = F.char_length(email) - F.char_length(F.regexp_replace(email, "@", ""))
    bad_email = email.isNotNull() & ((at_signs != 1) | email.rlike(r"\s"))
    tax = F.regexp_replace(F.col("tax_id"), r"[.\-]", "")
    bad_tax = F.col("tax_id").isNotNull() & ~tax.rlike(r"^[0-9]{11}\z")
    flags = (
        staging.where(is_filled("customer_code"))
        .groupBy(norm_code("customer_code").alias("customer_code"))
        .agg(
            (~F.bool_or(email.isNotNull())).alias("no_email"),
            F.bool_or(bad_email).alias("bad_email"),
            F.bool_or(bad_tax).alias("bad_tax_id"),
            (~F.bool_or(F.col("phone").isNotNull())).alias("no_phone"),
        )
    )
    return flags.where(F.col("no_email") | F.col("bad_email") | F.col("bad_tax_id") | F.col("no_phone"))


def payment_delay_stats(staging: DataFrame) -> DataFrame:
    """Per purchase month: orders, unpaid, paid before purchase, and payment delay."""
    orders = (
        staging.where(F.col(ORDER).isNotNull())
        .groupBy(ORDER)
        .agg(F.min("purchase_date").alias("_p"), F.min("payment_date").alias("_pay"))
        .where(F.col("_p").isNotNull())
        .withColumn("_days", F.datediff("_pay", "_p"))
    )
    return orders.groupBy(F.trunc("_p", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("_pay").isNull().cast("bigint")).alias("unpaid"),
        F.sum(F.coalesce(F.col("_pay") < F.col("_p"), F.lit(False)).cast("bigint")).alias("early"),
        F.avg("_days").alias("avg_days"),
        F.max("_days").cast("int").alias("max_days"),
    )
