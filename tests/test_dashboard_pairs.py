"""The top sales windows paired with stock windows equal the plain all-pairs
join, sort and limit on windows made up for the test, with a busy key."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import dashboard as B

SALES_W = "window_start timestamp, store_id string, product_id string, total_revenue double, " \
          "transaction_count long"
STOCK_W = "window_start timestamp, store_id string, product_id string, latest_stock int, " \
          "stock_status string"
PRODUCTS = "sku string, product_name string, category string"


def _tables(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 31, 12)
    keys = [("S1", "P1"), ("S1", "P2"), ("S2", "P1"), (None, "P1"), ("S3", "P3")]
    sales, stock = [], []
    for i in range(120):
        # Key ("S1", "P1") is busy: it takes most sales windows.
        store, product = keys[0] if rnd.random() < 0.6 else rnd.choice(keys)
        start = base - dt.timedelta(minutes=rnd.randrange(0, 36 * 60))
        revenue = float(rnd.choice([100, 250, rnd.randrange(1, 500)]))   # repeats make ties
        sales.append((start, store, product, revenue, rnd.randrange(1, 9)))
    for i in range(200):
        store, product = keys[0] if rnd.random() < 0.7 else rnd.choice(keys[:4])
        start = base - dt.timedelta(minutes=2 * i)
        stock.append((start, store, product, rnd.randrange(0, 50), "IN_STOCK"))
    sales = spark.createDataFrame(sales, SALES_W).dropDuplicates(
        ["window_start", "store_id", "product_id"])
    stock = spark.createDataFrame(stock, STOCK_W).dropDuplicates(
        ["window_start", "store_id", "product_id"])
    products = spark.createDataFrame([("P1", "Milk", "Dairy"), ("P2", "Bread", "Bakery")],
                                     PRODUCTS)   # P3 has no catalog row
    return sales, stock, products


def _plain(sales, stock, products, as_of, k):
    keys = ["store_id", "product_id"]
    recent = (sales.where(F.col("window_start") >= F.lit(as_of).cast("timestamp")
                          - F.expr("INTERVAL 1 DAY"))
              .select(*keys, F.col("window_start").alias("sales_window_start"),
                      "total_revenue", "transaction_count"))
    sku = products.select(F.col("sku").alias("product_id"), "product_name", "category")
    st = stock.select(*keys, F.col("window_start").alias("stock_window_start"),
                      "latest_stock", "stock_status")
    pairs = recent.join(sku, "product_id").join(st, keys)
    return [tuple(r) for r in pairs.orderBy(
        F.desc("total_revenue"), F.desc("sales_window_start"),
        F.col("store_id").asc_nulls_last(), F.col("product_id").asc_nulls_last(),
        F.desc("stock_window_start")).select(
        "product_name", "category", "store_id", "product_id", "sales_window_start",
        "total_revenue", "transaction_count", "stock_window_start", "latest_stock",
        "stock_status").limit(k).collect()]


@pytest.mark.parametrize("seed,k", [(1, 5), (2, 20), (3, 1)])
def test_top_windows_with_stock_equal_all_pairs(spark, seed, k):
    sales, stock, products = _tables(spark, seed)
    as_of = "2026-03-31 12:00:00"
    got = [tuple(r) for r in
           B.top_products_with_stock(sales, stock, products, as_of, k).collect()]
    assert got == _plain(sales, stock, products, as_of, k)
    assert len(got) == k
