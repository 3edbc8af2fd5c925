"""Sales beside the stock level and the announced price in force when they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.operators import parsing as P
from stockpulse.operators import sequence

EVENT_COLUMNS = ["partition", "offset", "kind", "event_id", "store_id", "product_id", "event_time", "quantity",
                 "unit_price"]
CONTEXT_COLUMNS = ["partition", "offset", "sale_id", "store_id", "product_id", "quantity", "unit_price",
                   "sale_timestamp", "stock_level", "stock_time", "announced_price", "price_time"]
#: Events of one product that a task handles together, in seconds.
_BUCKET = 6 * 3600


def context_events(messages: DataFrame) -> DataFrame:
    """Sales, stock movements and price changes that have a time, in one table.

    ``quantity`` is the units sold or the stock level after a movement, ``unit_price`` the
    price paid or announced. Each message is parsed once, as each topic has one kind."""
    def event(rows: DataFrame, kind: str, number: str, time: str, quantity, price) -> DataFrame:
        return rows.where(F.col(time).isNotNull()).select(
            *P.MESSAGE_ID, F.lit(kind).alias("kind"), F.col(number).alias("event_id"), "store_id", "product_id",
            F.col(time).alias("event_time"), quantity.alias("quantity"), price.alias("unit_price"), "broker_timestamp")

    no_price, no_quantity = F.lit(None).cast("double"), F.lit(None).cast("int")
    sales = event(P.normalize_sales(messages), "SALE", "sale_id", "sale_timestamp", F.col("quantity"), F.col("unit_price"))
    stock = event(P.normalize_movements(messages).where(F.col("current_stock").isNotNull()), "STOCK", "inventory_id",
                  "update_timestamp", F.col("current_stock"), no_price)
    prices = event(P.announced_prices(messages).withColumn("store_id", F.lit(None).cast("string")), "PRICE",
                   "price_change_id", "change_timestamp", no_quantity, F.col("new_price"))
    return sales.unionByName(stock).unionByName(prices)


def related_events(earlier: DataFrame, changes: DataFrame) -> DataFrame:
    """The events in ``earlier`` of the products in ``changes``. Sales from before the first movement
    or price change that ``changes`` has of their product are left out, as they stay as they are."""
    since = F.min(F.when(F.col("kind") != "SALE", F.col("event_time"))).alias("since")
    return (earlier.join(changes.groupBy("product_id").agg(since), "product_id")
            .where((F.col("kind") != "SALE") | (F.col("event_time") >= F.col("since"))).select(*earlier.columns))


def touched_sales(earlier: DataFrame, changes: DataFrame) -> DataFrame:
    """The sales in ``changes``, and those in ``earlier`` that happened at or after one of its
    movements (of their store and product) or price changes (of their product)."""
    def since(kind: str, keys: list[str]) -> DataFrame:
        return changes.where(F.col("kind") == kind).groupBy(*keys).agg(F.min("event_time").alias(f"{kind}_since"))

    store_keys = ["product_id", "store_id"]
    late = (earlier.where("kind = 'SALE'").join(since("STOCK", store_keys), store_keys, "left")
            .join(since("PRICE", ["product_id"]), "product_id", "left")
            .where(F.col("event_time") >= F.least("STOCK_since", "PRICE_since")))
    return changes.where("kind = 'SALE'").select(*EVENT_COLUMNS).unionByName(late.select(*EVENT_COLUMNS))


def sales_in_context(sales: DataFrame, events: DataFrame) -> DataFrame:
    """``sales`` with the latest stock level of their store and product and the latest announced
    price of their product, up to the moment of the sale; NULL where there is none.

    Of several at one time the one with the greatest id, then partition and offset counts.
    ``events`` holds the sales too."""
    def latest(kind: str, value: str):
        return F.when(F.col("kind") == kind, F.struct("event_time", "event_id", "partition", "offset", value))

    rows = sequence.up_to(sales, events, ["product_id", "store_id"], "event_time", "event_time",
                          latest("STOCK", "quantity"), "stock", bucket_seconds=_BUCKET, holds_left=True)
    rows = sequence.up_to(rows, events, ["product_id"], "event_time", "event_time",
                          latest("PRICE", "unit_price"), "price", bucket_seconds=_BUCKET, holds_left=True)
    return rows.select(
        "partition", "offset", F.col("event_id").alias("sale_id"), "store_id", "product_id", "quantity", "unit_price",
        F.col("event_time").alias("sale_timestamp"), F.col("stock.quantity").alias("stock_level"),
        F.col("stock.event_time").alias("stock_time"), F.col("price.unit_price").alias("announced_price"),
        F.col("price.event_time").alias("price_time"))
