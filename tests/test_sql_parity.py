"""Queries against their plain SQL statements, on clean and on odd tables."""

import pytest

from orderflow import jobs
from orderflow.operators import keys_sql, normalise_sql, quality_sql, stock_sql
from orderflow.plans import etl, rekey, rekey_sql
from orderflow.sources import feed, feed_sql

from compare import assert_same, duck
from datadir import data_root

CASES = {
    "restock": (jobs.restock_job, stock_sql.RESTOCK),
    "stock_on_order_day": (jobs.stock_on_order_day_job, stock_sql.STOCK_ON_ORDER_DAY),
    "stock_move_daily_balance": (jobs.stock_move_daily_balance_job, stock_sql.STOCK_MOVE_DAILY_BALANCE),
    "late_stock_moves": (jobs.late_stock_moves_job, stock_sql.LATE_STOCK_MOVES),
    "duplicate_stock_moves": (jobs.duplicate_stock_moves_job, stock_sql.DUPLICATE_STOCK_MOVES),
    "stock_duplicate_skus": (jobs.stock_duplicate_skus_job, stock_sql.STOCK_DUPLICATE_SKUS),
    "unstocked_skus": (jobs.unstocked_skus_job, stock_sql.UNSTOCKED_SKUS),
    "staging_profile": (jobs.staging_profile_job, quality_sql.STAGING_PROFILE),
    "duplicate_staging_lines": (jobs.duplicate_staging_lines_job, quality_sql.DUPLICATE_STAGING_LINES),
    "redelivered_batches": (jobs.redelivered_batches_job, quality_sql.REDELIVERED_BATCHES),
    "late_lines": (jobs.late_lines_job, quality_sql.LATE_LINES),
    "customers_by_tax_id": (jobs.customers_by_tax_id_job, quality_sql.CUSTOMERS_BY_TAX_ID),
    "customer_address_variants": (jobs.customer_address_variants_job, quality_sql.CUSTOMER_ADDRESS_VARIANTS),
    "order_customer_conflicts": (jobs.order_customer_conflicts_job, quality_sql.ORDER_CUSTOMER_CONFLICTS),
    "sku_price_changes": (jobs.sku_price_changes_job, quality_sql.SKU_PRICE_CHANGES),
    "price_mismatch_lines": (jobs.price_mismatch_lines_job, quality_sql.PRICE_MISMATCH_LINES),
    "currency_mix": (jobs.currency_mix_job, quality_sql.CURRENCY_MIX),
    "customer_contact_issues": (jobs.customer_contact_issues_job, quality_sql.CUSTOMER_CONTACT_ISSUES),
    "payment_delay_stats": (jobs.payment_delay_stats_job, quality_sql.PAYMENT_DELAY_STATS),
    "customer_address_history": (jobs.customer_address_history_job, quality_sql.CUSTOMER_ADDRESS_HISTORY),
    "customer_identity_resolution": (jobs.customer_identity_resolution_job, quality_sql.CUSTOMER_IDENTITY_RESOLUTION),
    "rekey_customers_by_tax_id": (rekey.rekey_customers_by_tax_id_job, rekey_sql.REKEY_CUSTOMERS_BY_TAX_ID),
    "load_customers": (jobs.load_customers_job, normalise_sql.LOAD_CUSTOMERS),
    "load_products": (jobs.load_products_job, normalise_sql.LOAD_PRODUCTS),
    "load_orders": (jobs.load_orders_job, normalise_sql.LOAD_ORDERS),
    "seed_stock": (jobs.seed_stock_job, normalise_sql.SEED_STOCK),
    "assign_ids": (jobs.assign_ids_job, keys_sql.ASSIGN_IDS),
    "duplicate_keys": (jobs.duplicate_keys_job, keys_sql.DUPLICATE_KEYS),
    "orphan_rows": (jobs.orphan_rows_job, keys_sql.ORPHAN_ROWS),
    "read_feed": (feed.read_feed_job, feed_sql.READ_FEED),
    "validate_feed": (etl.validate_feed_job, feed_sql.VALIDATE_FEED),
    "file_load_manifest": (feed.file_load_manifest_job, feed_sql.FILE_LOAD_MANIFEST),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql)
