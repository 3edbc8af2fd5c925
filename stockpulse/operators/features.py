"""Features for the demand and stock models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.common import avg_double


def daily_demand(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Daily demand per (product, store, day) with catalog and calendar fields.

    ``day_of_week`` counts Sunday = 1 through Saturday = 7.
    """
    day = F.to_date("transaction_time").alias("day")
    agg = sales.groupBy("product_key", "store_key", day).agg(
        F.sum("quantity").cast("bigint").alias("daily_demand"),
        F.sum("revenue").alias("daily_revenue"),
        F.count(F.lit(1)).alias("transaction_count"),
        avg_double("unit_price").alias("avg_unit_price"))
    df = (agg.join(products.select("product_key", "category", "brand"), "product_key", "left")
          .join(stores.select("store_key", "region"), "store_key", "left"))
    dow = F.dayofweek("day")
    return df.select("product_key", "store_key", "category", "brand", "region", "day",
                     "daily_demand", "daily_revenue", "transaction_count", "avg_unit_price",
                     dow.alias("day_of_week"), F.month("day").alias("month"),
                     F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"))


LAGS = (1, 7, 30)
ROLLING = (7, 30)


def demand_features(daily: DataFrame) -> DataFrame:
    """Lagged and trailing-mean demand per (store, product), counted in days
    with sales; only rows with a 30th earlier sale day are kept.

    A key has at most one row per calendar day, so each window partition is
    bounded by the length of the calendar, however busy the key is.
    """
    w = Window.partitionBy("store_key", "product_key").orderBy("day")
    df = daily
    for n in LAGS:
        df = df.withColumn(f"demand_lag_{n}", F.lag("daily_demand", n).over(w))
    for n in ROLLING:
        df = df.withColumn(f"rolling_avg_{n}",
                           F.avg("daily_demand").over(w.rowsBetween(-n, -1)))
    return (df.where(F.col("demand_lag_30").isNotNull())
            .select("product_key", "store_key", "category", "brand", "region", "day",
                    "daily_demand", "avg_unit_price", "day_of_week", "month", "is_weekend",
                    *[f"demand_lag_{n}" for n in LAGS], *[f"rolling_avg_{n}" for n in ROLLING]))


def stock_features(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Stock and sales aggregates per (store, product) as the pairing of every
    stock row with every sale of the key defines them, without forming pairs.

    For ``n`` stock rows and ``m`` sales of a key the pairs repeat each stock
    value ``m`` times and each sale ``n`` times: means are unchanged, counts
    and sums scale, and the sample deviation over the ``n * m`` pairs is
    ``sqrt(var_pop(stock) * n*m / (n*m - 1))``.
    """
    keys = ["store_key", "product_key"]
    q = F.col("quantity_on_hand")
    inv = inventory.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(q).alias("avg_stock_level"),
        F.var_pop(q).alias("var_pop"), F.count_if(q <= 0).alias("outs"))
    sal = sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"), F.sum("quantity").alias("qty"),
        avg_double("unit_price").alias("avg_price"))
    df = inv.join(sal, keys)
    pairs = F.col("n") * F.col("m")
    vol = F.when(pairs > 1, F.sqrt(F.col("var_pop") * pairs / (pairs - 1)))
    total_sales = (F.col("n") * F.col("qty")).cast("bigint")
    avg_stock = F.col("avg_stock_level").cast("double")
    return df.select(
        *keys, avg_stock.alias("avg_stock_level"), vol.alias("stock_volatility"),
        (F.col("m") * F.col("outs")).cast("bigint").alias("stock_out_events"),
        total_sales.alias("total_sales"), pairs.cast("bigint").alias("sales_count"),
        "avg_price",
        ((F.col("m") * F.col("outs")) / pairs).cast("double").alias("stock_out_rate"),
        F.when(avg_stock > 0, total_sales / avg_stock).otherwise(F.lit(0.0))
        .alias("sales_per_stock"))
