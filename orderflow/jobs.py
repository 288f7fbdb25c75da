"""Ready-to-run jobs: each reads a workload folder and returns a DataFrame.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet
table per input name, and composes the operators of the library.  Nothing is
collected: the caller decides whether to show, count or write the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import norm_code
from orderflow.operators import forecast, history, identity, keys, quality, reports
from orderflow.operators.allocation import allocate, check_availability, order_demand
from orderflow.operators.normalise import (
    all_products,
    catalogue,
    load_customers,
    load_order_items,
    load_orders,
    load_products,
    seed_stock,
    stored_catalogue,
)
from orderflow.operators.pricing import (
    lines_by_value,
    order_dates,
    order_lines,
    order_queue,
    order_totals,
    ordered_lines,
)
from orderflow.operators.dispatch import packing_rows, write_packing_lists
from orderflow.operators.stock import availability_on_order_day, opening_balances, restock
from orderflow.plans import incremental
from orderflow.plans.fulfilment import (
    DEFAULT_AS_OF,
    FulfilmentInputs,
    FulfilmentRun,
    order_place,
    order_service,
)
from orderflow.session import scratch_path
from orderflow.sources.tables import Workload, read_table

ORDER = "source_order_id"


def _priced(spark: SparkSession, root: str, distinct: bool = True) -> tuple[Workload, DataFrame]:
    w = Workload.load(spark, root)
    cat = catalogue(w.products, load_products(w.staging, w.products))
    return w, order_lines(w.staging, cat, distinct=distinct)


def _run(spark: SparkSession, root: str, **kwargs) -> FulfilmentRun:
    return FulfilmentRun(FulfilmentInputs.from_workload(Workload.load(spark, root)), **kwargs)


# Pricing -------------------------------------------------------------------


def order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Priced order lines, duplicates removed."""
    return _priced(spark, root)[1]


def order_lines_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Priced order lines, one per qualifying staging row."""
    return _priced(spark, root, distinct=False)[1]


def order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Per order: customer, priced lines, units and value."""
    return order_totals(_priced(spark, root)[1]).select(ORDER, "customer_code", "n_lines", "units", "amount")


def lines_by_value_job(spark: SparkSession, root: str) -> DataFrame:
    """Priced lines numbered by value, highest first."""
    return lines_by_value(_priced(spark, root)[1])


def order_queue_job(spark: SparkSession, root: str, priority: str = "customer") -> DataFrame:
    """Every priced order with its place in the service sequence."""
    return order_queue(order_totals(_priced(spark, root)[1]), priority)


# Stock and allocation --------------------------------------------------------


def check_availability_job(spark: SparkSession, root: str) -> DataFrame:
    """Each order tested alone against the opening stock snapshot."""
    w = Workload.load(spark, root)
    return check_availability(order_demand(ordered_lines(w.staging)), opening_balances(w.stock))


def _allocate(spark: SparkSession, root: str, priority: str, check: str) -> DataFrame:
    w, lines = _priced(spark, root)
    out, _ = allocate(lines.checkpoint(eager=True), opening_balances(w.stock), priority=priority, check=check)
    return out


def allocate_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders served all-or-nothing in customer priority."""
    return _allocate(spark, root, "customer", "summed")


def allocate_by_value_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders served all-or-nothing, most valuable first."""
    return _allocate(spark, root, "value", "summed")


def allocate_per_line_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders served checking each line alone against the balance."""
    return _allocate(spark, root, "customer", "per_line")


def restock_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Opening, moved and closing stock per SKU at ``as_of``."""
    w = Workload.load(spark, root)
    return restock(w.stock, w.moves, as_of)


# One fulfilment run ----------------------------------------------------------


def process_orders_rerun_job(spark: SparkSession, root: str) -> DataFrame:
    """A run that revisits every priced order whatever its stored status."""
    return _run(spark, root, reprocess=True).results()


def debit_stock_job(spark: SparkSession, root: str) -> DataFrame:
    """Opening, debited and closing stock per SKU after one run."""
    return _run(spark, root).closing_stock()


def update_order_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Every order header with the run's status where the run visited it."""
    return _run(spark, root).order_statuses().select("order_id", ORDER, "status")


def dispatch_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """What one run sends, written as one packing list per shipping service."""
    run = _run(spark, root)
    rows = packing_rows(run.demand, run.decisions, run.inputs.staging)
    return write_packing_lists(rows, scratch_path(spark, "packing-lists"))


def stock_on_order_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Each order tested alone against the stock of the day it was bought."""
    w, lines = _priced(spark, root)
    return availability_on_order_day(order_demand(lines), order_dates(w.staging), w.stock, w.moves)


# Reports on a run ------------------------------------------------------------


def shortage_by_sku_job(spark: SparkSession, root: str) -> DataFrame:
    """SKUs that blocked pending orders, with the units short and the value held up."""
    run = _run(spark, root)
    return reports.shortage_by_sku(run.turn_balances(), run.visited)


def backorder_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU of pending orders: orders, units wanted and stock left."""
    run = _run(spark, root)
    return reports.backorder_demand(run.demand, run.decisions, run.closing_stock())


def restock_recommendation_job(spark: SparkSession, root: str) -> DataFrame:
    """Units to buy per SKU so every pending order could be served."""
    run = _run(spark, root)
    return reports.restock_recommendation(reports.backorder_demand(run.demand, run.decisions, run.closing_stock()))


def pending_order_aging_job(spark: SparkSession, root: str) -> DataFrame:
    """Age of every pending order at the run date, bucketed."""
    run = _run(spark, root)
    return reports.pending_order_aging(run.visited, run.order_dates(), run.as_of)


def fill_rate_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Per order date: visited and processed orders and value."""
    run = _run(spark, root)
    return reports.fill_rate_by_day(run.visited, run.order_dates())


def fulfilment_by_shipping_service_job(spark: SparkSession, root: str) -> DataFrame:
    """Processed and pending orders and value per shipping service."""
    run = _run(spark, root)
    return reports.fulfilment_by_shipping_service(run.visited, order_service(run.inputs.staging))


def status_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders and value by status before and after one run."""
    run = _run(spark, root)
    return reports.status_transitions(run.totals, run.inputs.headers, run.decisions)


# Reports on priced orders ----------------------------------------------------


def customer_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, units, value, first and last order date."""
    w, lines = _priced(spark, root)
    return reports.customer_order_summary(order_totals(lines), order_dates(w.staging))


def top_customers_by_value_job(spark: SparkSession, root: str) -> DataFrame:
    """The hundred customers with the highest order value."""
    w, lines = _priced(spark, root)
    return reports.top_customers_by_value(reports.customer_order_summary(order_totals(lines), order_dates(w.staging)))


def top_skus_by_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """The fifty SKUs with the most units ordered."""
    return reports.top_skus_by_demand(ordered_lines(_staging(spark, root)))


def daily_demand_by_sku_job(spark: SparkSession, root: str) -> DataFrame:
    """Units and orders per SKU per order date."""
    staging = _staging(spark, root)
    return reports.daily_demand_by_sku(ordered_lines(staging), order_dates(staging))


def sales_rollup_geo_job(spark: SparkSession, root: str) -> DataFrame:
    """Order value by country, state and city with subtotals and a total."""
    w, lines = _priced(spark, root)
    return reports.sales_rollup_geo(order_totals(lines), order_place(w.staging))


def repeat_customer_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first order: customers and those ordering again within 90 days."""
    w, lines = _priced(spark, root)
    return reports.repeat_customer_cohorts(order_totals(lines), order_dates(w.staging))


def approx_order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of order value per month."""
    w, lines = _priced(spark, root)
    return reports.approx_order_value_quantiles(order_totals(lines), order_dates(w.staging))


def unstocked_skus_job(spark: SparkSession, root: str) -> DataFrame:
    """Ordered SKUs without any stock row."""
    w = Workload.load(spark, root)
    return quality.unstocked_skus(ordered_lines(w.staging), w.stock)


def price_mismatch_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines whose own price differs from the catalogue price, per SKU."""
    w = Workload.load(spark, root)
    return quality.price_mismatch_lines(w.staging, stored_catalogue(w.products))


# Staging and stock quality ---------------------------------------------------


def _staging(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def staging_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Per feed column: nulls, blanks, over-limit values and distinct values."""
    return quality.staging_profile(_staging(spark, root))


def duplicate_staging_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows repeated with every column equal."""
    return quality.duplicate_staging_lines(_staging(spark, root))


def redelivered_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose lines repeat an earlier batch exactly."""
    return quality.redelivered_batches(_staging(spark, root))


def late_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging lines loaded more than two days after purchase."""
    return quality.late_lines(_staging(spark, root))


def customers_by_tax_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Tax ids shared by two or more customer codes."""
    return quality.customers_by_tax_id(_staging(spark, root), read_table(spark, root, "customer_master"))


def customer_address_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivery addresses per customer code and the one the customer row keeps."""
    return quality.customer_address_variants(_staging(spark, root))


def stock_duplicate_skus_job(spark: SparkSession, root: str) -> DataFrame:
    """SKUs with more than one stock row."""
    return quality.stock_duplicate_skus(read_table(spark, root, "stock_levels"))


def order_customer_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed orders whose lines name more than one customer code."""
    return quality.order_customer_conflicts(_staging(spark, root))


def sku_price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unit prices per SKU over the year, first and last."""
    return quality.sku_price_changes(_staging(spark, root))


def late_stock_moves_job(spark: SparkSession, root: str) -> DataFrame:
    """Stock moves recorded more than a day after they happened."""
    return quality.late_stock_moves(read_table(spark, root, "stock_moves"))


def duplicate_stock_moves_job(spark: SparkSession, root: str) -> DataFrame:
    """Stock moves repeating an earlier one in every field but the id."""
    return quality.duplicate_stock_moves(read_table(spark, root, "stock_moves"))


def stock_move_daily_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """Net daily stock movement per SKU with its running total."""
    return quality.stock_move_daily_balance(read_table(spark, root, "stock_moves"))


def currency_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging lines, orders and units per currency."""
    return quality.currency_mix(_staging(spark, root))


def customer_contact_issues_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer codes with missing or malformed contact data."""
    return quality.customer_contact_issues(_staging(spark, root))


def approx_distinct_buyers_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per purchase day.

    A HyperLogLog++ sketch at 1% relative error can still miss a small day by
    more than 5% (one buyer in twenty), so the count is taken exactly with a
    two-level aggregation: (day, buyer) pairs combine map-side, then each day
    counts its pairs.  Only distinct pairs cross the shuffle.
    """
    s = _staging(spark, root)
    pairs = (
        s.where(F.col("purchase_date").isNotNull())
        .select("purchase_date", norm_code("customer_code").alias("_code"))
        .where(F.col("_code") != "")
        .groupBy("purchase_date", "_code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    days = s.where(F.col("purchase_date").isNotNull()).select("purchase_date").distinct()
    counts = pairs.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("buyers"))
    return days.join(counts, "purchase_date", "left").select(
        "purchase_date", F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers")
    )


def approx_top_skus_job(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """SKUs holding at least ``share`` of staging lines.

    Counts per SKU combine map-side, so the count is exact at the cost of one
    small shuffle; exact counts meet any error bound.
    """
    s = _staging(spark, root).select(norm_code("sku").alias("sku")).where(F.col("sku") != "")
    counts = s.groupBy("sku").agg(F.count(F.lit(1)).alias("lines")).checkpoint(eager=True)
    total = counts.agg(F.sum("lines")).first()[0] or 0
    return (
        counts.withColumn("share", F.col("lines") / F.lit(total))
        .where(F.col("lines") >= F.lit(share * total))
        .select("sku", "lines", "share")
    )


# Keys and integrity ----------------------------------------------------------


def assign_ids_job(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Dense ids for the distinct SKUs of staging."""
    return keys.distinct_sku_ids(_staging(spark, root), start=start)


def duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Key values found on more than one row, and null primary keys."""
    t = {n: read_table(spark, root, n) for n in ["customer_master", "product_master", "stock_levels", "order_headers", "stock_moves"]}
    checks = [
        keys.duplicate_keys(t["customer_master"], "customer_master", "customer_id", primary=True),
        keys.duplicate_keys(t["product_master"], "product_master", "product_id", primary=True),
        keys.duplicate_keys(t["stock_levels"], "stock_levels", "stock_id", primary=True),
        keys.duplicate_keys(t["order_headers"], "order_headers", "order_id", primary=True),
        keys.duplicate_keys(t["stock_moves"], "stock_moves", "move_id", primary=True),
        keys.duplicate_keys(t["product_master"], "product_master", "sku", primary=False, normalise=True),
        keys.duplicate_keys(t["customer_master"], "customer_master", "customer_code", primary=False, normalise=True),
        keys.duplicate_keys(t["stock_levels"], "stock_levels", "sku", primary=False, normalise=True),
        keys.duplicate_keys(t["order_headers"], "order_headers", ORDER, primary=False),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def orphan_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose foreign key matches no parent row."""
    headers = read_table(spark, root, "order_headers")
    customers = read_table(spark, root, "customer_master")
    stock = read_table(spark, root, "stock_levels")
    products = read_table(spark, root, "product_master")
    return keys.orphan_rows(headers, "order_headers", "order_id", "customer_id", customers, "customer_id").unionByName(
        keys.orphan_rows(stock, "stock_levels", "stock_id", "product_id", products, "product_id")
    )


# Normalisation ---------------------------------------------------------------


def load_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """New customer rows for codes the customer table lacks."""
    w = Workload.load(spark, root)
    return load_customers(w.staging, w.customers)


def load_products_job(spark: SparkSession, root: str) -> DataFrame:
    """New product rows for SKUs the catalogue lacks."""
    w = Workload.load(spark, root)
    return load_products(w.staging, w.products)


def load_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """New order headers for feed orders without one."""
    w = Workload.load(spark, root)
    new_customers = load_customers(w.staging, w.customers)
    return load_orders(w.staging, w.headers, w.customers, new_customers)


def load_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Order items for every staging line of the newly headed orders."""
    w = Workload.load(spark, root)
    new_customers = load_customers(w.staging, w.customers)
    new_orders = load_orders(w.staging, w.headers, w.customers, new_customers)
    cat = catalogue(w.products, load_products(w.staging, w.products))
    return load_order_items(w.staging, new_orders, cat)


def seed_stock_job(spark: SparkSession, root: str) -> DataFrame:
    """Zero stock rows for products whose SKU has none."""
    w = Workload.load(spark, root)
    products = all_products(w.products, load_products(w.staging, w.products))
    return seed_stock(products, w.stock)


def payment_delay_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month: orders, unpaid, paid early, and payment delay."""
    return quality.payment_delay_stats(_staging(spark, root))


def customer_address_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the delivery addresses used over time as versioned periods."""
    return history.customer_address_history(_staging(spark, root))


def customer_identity_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer codes linked through shared tax ids or e-mails, transitively."""
    staging = _staging(spark, root)
    customers = read_table(spark, root, "customer_master")
    return identity.resolve_identities(
        identity.all_codes(staging, customers), identity.identity_facts(staging, customers)
    )


def demand_forecast_by_sku_job(spark: SparkSession, root: str) -> DataFrame:
    """Next week's units per SKU from recent daily demand."""
    w, lines = _priced(spark, root)
    return forecast.demand_forecast(lines, order_dates(w.staging), w.moves)


def incremental_allocation_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders decided batch by batch as staging batches arrive."""
    w = Workload.load(spark, root)
    cat = catalogue(w.products, load_products(w.staging, w.products))
    allocator = incremental.IncrementalAllocator(spark, scratch_path(spark, "allocation"))
    return allocator.apply(w.staging, cat, opening_balances(w.stock))


def stock_cover_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Days of cover per SKU: closing stock after a run over the forecast daily rate."""
    run = _run(spark, root)
    fc = forecast.demand_forecast(run.lines, run.order_dates(), run.inputs.moves)
    return forecast.stock_cover(run.closing_stock(), fc)
