"""Each report with a reference SQL statement equals it on the sf0.01 tables."""

from __future__ import annotations

import pytest

import oracle
from stockpulse.plans import events, jobs, ml, reports
from stockpulse.plans import sql as refsql

# Output keys where a report has one; other reports are compared as multisets.
KEYS = {
    "daily_sales_kpis": ["sale_date", "store_key", "product_key"],
    "latest_inventory": ["store_key", "product_key"],
    "product_ranking": ["product_key"], "store_ranking": ["store_key"],
    "current_inventory": ["inventory_id"], "customer_behavior": ["customer_id"],
    "daily_demand": ["product_key", "store_key", "day"],
    "stock_features": ["store_key", "product_key"], "reorder_plan": ["store_key", "product_key"],
    "job_run_log": ["job_id"], "daily_sales_summary": ["date_key", "store_key", "product_key"],
    "sales_measures": ["date_key"], "inventory_measures": ["store_key"],
    "running_revenue": ["date_key"], "revenue_yoy": ["month_start"],
    "normalize_sales": ["topic", "partition", "offset"],
    "normalize_movements": ["topic", "partition", "offset"],
    "parse_stock_snapshots": ["topic", "partition", "offset"],
    "parse_sale_snapshots": ["topic", "partition", "offset"],
    "store_product_stock_turnover_daily": ["store_key", "product_key", "date_key"],
    "store_abc_classes": ["store_key", "product_key"],
    "sales_velocity": ["store_key", "product_key"],
    "stock_availability": ["store_key", "product_key"],
    "restock_recency": ["store_key", "product_key"],
    "customer_segments": ["customer_id"], "forecast_accuracy": ["model_version", "product_key"],
    "stock_reconciliation": ["store_key", "product_key", "last_updated"],
}
# Ordered reports are compared row by row.
ORDERED = {"top_sellers_today", "job_status", "stock_exceptions", "latest_sales_windows",
           "hourly_store_sales", "store_stock_status"}


def runner(name):
    for module in (reports, events, ml, jobs):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def con(sf_small):
    return oracle.duck(sf_small)


@pytest.mark.parametrize("name", refsql.names())
def test_matches_reference_sql(spark, sf_small, con, name):
    df = runner(name)(spark, sf_small)
    assert df.count() > 0, f"{name} returned no rows"
    problems = oracle.compare(df, refsql.load(name), con, key=KEYS.get(name),
                              ordered=name in ORDERED)
    assert not problems, "\n".join(problems)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return oracle.duck(odd_dir)


@pytest.mark.parametrize("name", refsql.names())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    """The same statements hold on tables with nulls, repeated rows and keys."""
    df = runner(name)(spark, odd_dir)
    problems = oracle.compare(df, refsql.load(name), odd_con, key=KEYS.get(name),
                              ordered=name in ORDERED)
    assert not problems, "\n".join(problems)
