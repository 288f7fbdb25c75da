"""Pricing queries against their plain SQL statements."""

import pytest

from orderflow import jobs
from orderflow.operators import pricing_sql

from compare import assert_same, duck
from datadir import data_root

CASES = {
    "order_lines": (jobs.order_lines_job, pricing_sql.ORDER_LINES),
    "order_lines_all": (jobs.order_lines_all_job, pricing_sql.ORDER_LINES_ALL),
    "order_totals": (jobs.order_totals_job, pricing_sql.ORDER_TOTALS),
    "lines_by_value": (jobs.lines_by_value_job, pricing_sql.LINES_BY_VALUE),
    "order_queue": (jobs.order_queue_job, pricing_sql.ORDER_QUEUE_BY_CUSTOMER),
    "check_availability": (jobs.check_availability_job, pricing_sql.CHECK_AVAILABILITY),
    "top_skus_by_demand": (jobs.top_skus_by_demand_job, pricing_sql.TOP_SKUS_BY_DEMAND),
    "customer_order_summary": (jobs.customer_order_summary_job, pricing_sql.CUSTOMER_ORDER_SUMMARY),
    "top_customers_by_value": (jobs.top_customers_by_value_job, pricing_sql.TOP_CUSTOMERS_BY_VALUE),
    "daily_demand_by_sku": (jobs.daily_demand_by_sku_job, pricing_sql.DAILY_DEMAND_BY_SKU),
    "repeat_customer_cohorts": (jobs.repeat_customer_cohorts_job, pricing_sql.REPEAT_CUSTOMER_COHORTS),
    "sales_rollup_geo": (jobs.sales_rollup_geo_job, pricing_sql.SALES_ROLLUP_GEO),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql)
