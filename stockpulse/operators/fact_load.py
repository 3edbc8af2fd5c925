"""Loads sale messages into the star's sales fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.parsing import MESSAGE_ID
from stockpulse.sources.sinks import _folder_ids

FACT_COLUMNS = ["sale_id", "date_key", "product_key", "store_key", "quantity", "revenue", "cost", "profit",
                "transaction_time", "customer_id", "payment_method", "unit_price"]
#: The message with the smallest of these is the one that counts for a sale.
_ARRIVAL = ["broker_timestamp", "partition", "offset"]
_MONEY = "decimal(10,2)"


def _exact(column: str) -> Column:
    """An amount as a decimal; NULL where it is too large for one."""
    return F.col(column).try_cast("decimal(24,6)")


def priced_sales(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Sale messages as fact rows with the ``reason`` why one cannot be loaded, or NULL.

    A sale needs a store and product of the catalogs, a time, a positive quantity and price, a
    total within a cent of their product, and amounts that the fact's columns can hold."""
    store = stores.where("store_id is not null").groupBy("store_id").agg(F.min("store_key").alias("store_key"))
    product = (products.where("sku is not null").groupBy(F.col("sku").alias("product_id"))
               .agg(F.min(F.struct("product_key", "unit_cost")).alias("product")))
    joined = sales.join(store, "store_id", "left").join(product, "product_id", "left")
    total, price = _exact("total_amount"), _exact("unit_price")
    rows = joined.select(
        *MESSAGE_ID, "broker_timestamp", "sale_id", F.to_date("sale_timestamp").alias("date_key"),
        F.col("product.product_key").alias("product_key"), "store_key", "quantity",
        F.round(total, 2).try_cast(_MONEY).alias("revenue"),
        (F.col("quantity") * F.col("product.unit_cost")).try_cast(_MONEY).alias("cost"),
        F.col("sale_timestamp").alias("transaction_time"), F.coalesce("customer_id", F.lit("")).alias("customer_id"),
        F.coalesce("payment_method", F.lit("")).alias("payment_method"),
        F.round(price, 2).try_cast(_MONEY).alias("unit_price"),
        F.coalesce(F.abs(total - F.col("quantity") * price) <= F.lit("0.01").cast("decimal(3,2)"), F.lit(False)).alias("adds_up"),
        F.coalesce((F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False)).alias("positive"))
    rows = rows.withColumn("profit", (F.col("revenue") - F.col("cost")).try_cast(_MONEY))
    reason = (F.when(F.col("sale_id").isNull(), "no sale id").when(F.col("store_key").isNull(), "unknown store")
              .when(F.col("product_key").isNull(), "unknown product").when(F.col("transaction_time").isNull(), "no time")
              .when(~F.col("positive"), "quantity or price not positive").when(~F.col("adds_up"), "total does not add up")
              .when(F.col("profit").isNull() | F.col("unit_price").isNull(), "amount out of range"))
    return rows.withColumn("reason", reason).select(*MESSAGE_ID, "broker_timestamp", *FACT_COLUMNS, "reason")


def _stored(like: DataFrame, path: str) -> DataFrame:
    """What earlier loads have written to a table, or no rows."""
    if not _folder_ids(like.sparkSession, path, "load"):
        return like.limit(0)
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def load_sales_fact(sales: DataFrame, stores: DataFrame, products: DataFrame, path: str) -> DataFrame:
    """Add sale messages to the fact stored below ``path`` and return the whole fact.

    One row per ``sale_id``: of several messages the one that reached the broker first counts,
    whichever is loaded first. A load adds, under its date, each sale that the fact lacks or
    has from a later message only, so repeating it adds nothing. Sales that cannot be loaded
    are set aside once, with their position and the reason."""
    spark = sales.sparkSession
    rows = priced_sales(sales, stores, products).persist()
    arrival = F.struct(*_ARRIVAL)
    facts, rejected = rows.where("reason is null").drop("reason"), rows.where("reason is not null").select(
        *MESSAGE_ID, "sale_id", "reason")
    number = max(_folder_ids(spark, f"{path}/rejected", "load"), default=0) + 1
    first = facts.groupBy("sale_id").agg(F.min_by(F.struct(*facts.columns), arrival).alias("r")).select("r.*")
    known = _stored(facts, f"{path}/fact").groupBy("sale_id").agg(F.min(arrival).alias("known"))
    new = (first.join(known, "sale_id", "left").where(F.col("known").isNull() | (arrival < F.col("known"))).drop("known"))
    new.write.mode("overwrite").partitionBy("date_key").parquet(f"{path}/fact/load={number}")
    (rejected.join(_stored(rejected, f"{path}/rejected").select(*MESSAGE_ID), MESSAGE_ID, "left_anti")
     .write.mode("overwrite").parquet(f"{path}/rejected/load={number}"))
    result = _stored(facts, f"{path}/fact")
    rows.unpersist()
    return result.groupBy("sale_id").agg(F.min_by(F.struct(*FACT_COLUMNS), arrival).alias("r")).select("r.*")
