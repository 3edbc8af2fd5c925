"""Sliding event-time window metrics per (window, store, product).

Windows are epoch-aligned and half-open ``[start, end)``. Each function works
on batch and streaming frames; on a stream the caller's watermark decides when
a window is final, and the same aggregation runs incrementally in the state
store. A NULL store or product id forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.common import ratio

KEYS = ["store_id", "product_id"]


def _windowed(df: DataFrame, ts: str, size: str, slide: str, watermark: str | None):
    if df.isStreaming and watermark:
        df = df.withWatermark(ts, watermark)
    return df.groupBy(F.window(ts, size, slide).alias("w"), *KEYS)


def _bounds():
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


def sales_window_metrics(sales: DataFrame, exact: bool = False, size: str = "5 minutes",
                         slide: str = "1 minute", watermark: str = "1 minute") -> DataFrame:
    """Sliding sales metrics: units, revenue, mean price, sales, distinct customers."""
    dated = sales.where(F.col("sale_timestamp").isNotNull())
    if not exact:
        distinct = F.approx_count_distinct("customer_id")
    elif sales.isStreaming:
        # Streams reject count(distinct); the set of one window's customers is small.
        distinct = F.size(F.collect_set("customer_id"))
    else:
        distinct = F.count_distinct("customer_id")
    agg = _windowed(dated, "sale_timestamp", size, slide, watermark).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.count(F.lit(1)).alias("transaction_count"),
        distinct.cast("bigint").alias("unique_customers"))
    return agg.select(*_bounds(), *KEYS, "total_quantity", "total_revenue", "avg_unit_price",
                      "transaction_count", "unique_customers")


def stock_window_metrics(levels: DataFrame, size: str = "10 minutes", slide: str = "2 minutes",
                         watermark: str = "2 minutes") -> DataFrame:
    """Sliding stock-level metrics from level snapshots.

    The latest snapshot of a window is the greatest update time, then the
    greatest inventory id (then offset), chosen with ``max_by`` so that the
    result never depends on arrival order.
    """
    dated = levels.where(F.col("update_timestamp").isNotNull())
    order = F.struct("update_timestamp", "inventory_id", "offset")
    latest = F.max_by(F.struct("current_stock", "minimum_stock", "maximum_stock",
                               "reorder_point"), order)
    agg = _windowed(dated, "update_timestamp", size, slide, watermark).agg(
        latest.alias("l"),
        F.count(F.lit(1)).alias("update_count"),
        F.min("current_stock").alias("min_observed_stock"),
        F.max("current_stock").alias("max_observed_stock"))
    stock = F.col("l.current_stock")
    status = (F.when(stock <= 0, "OUT_OF_STOCK")
              .when(stock <= F.col("l.reorder_point"), "LOW_STOCK")
              .otherwise("IN_STOCK"))
    return agg.select(
        *_bounds(), *KEYS, stock.alias("latest_stock"),
        F.col("l.minimum_stock").alias("min_stock"), F.col("l.maximum_stock").alias("max_stock"),
        F.col("l.reorder_point").alias("reorder_level"), "update_count", "min_observed_stock",
        "max_observed_stock", status.alias("stock_status"),
        (ratio(stock, F.col("l.maximum_stock")) * 100).alias("stock_percentage"))


def movement_window_metrics(movements: DataFrame, low: int = 10, size: str = "10 minutes",
                            slide: str = "2 minutes", watermark: str = "2 minutes") -> DataFrame:
    """Sliding stock metrics from movement messages, status at a fixed low mark."""
    dated = movements.where(F.col("update_timestamp").isNotNull())
    order = F.struct("update_timestamp", "inventory_id", "offset")
    agg = _windowed(dated, "update_timestamp", size, slide, watermark).agg(
        F.max_by(F.struct("current_stock"), order).alias("l"),
        F.sum("quantity_change").cast("bigint").alias("total_quantity_change"),
        F.count(F.lit(1)).alias("update_count"),
        F.min("current_stock").alias("min_observed_stock"),
        F.max("current_stock").alias("max_observed_stock"))
    stock = F.col("l.current_stock")
    status = (F.when(stock <= 0, "OUT_OF_STOCK").when(stock <= low, "LOW_STOCK")
              .when(stock.isNotNull(), "IN_STOCK"))
    return agg.select(*_bounds(), *KEYS, stock.alias("latest_stock"), "total_quantity_change",
                      "update_count", "min_observed_stock", "max_observed_stock",
                      status.alias("stock_status"))


def turnover_window_metrics(levels: DataFrame, size: str = "30 minutes",
                            slide: str = "5 minutes", watermark: str = "5 minutes") -> DataFrame:
    """Thirty-minute stock turnover metrics: mean, volatility, updates, low share."""
    dated = levels.where(F.col("update_timestamp").isNotNull())
    low = F.coalesce(F.col("current_stock") <= F.col("reorder_point"), F.lit(False))
    agg = _windowed(dated, "update_timestamp", size, slide, watermark).agg(
        F.avg("current_stock").alias("avg_stock_level"),
        F.stddev_samp("current_stock").alias("stock_volatility"),
        F.count(F.lit(1)).alias("stock_updates"),
        F.count_if(low).alias("_low"))
    return agg.select(*_bounds(), *KEYS, "avg_stock_level", "stock_volatility",
                      "stock_updates",
                      (ratio("_low", "stock_updates") * 100).alias("low_stock_percentage"))


def sales_partial_states(sales: DataFrame, slice_col: str = "partition",
                         size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Partial window states per slice: sums, counts and a customer HLL sketch.

    States are mergeable: sums and counts add up, and HLL sketches union, so
    any grouping of slices merges to the same result.
    """
    dated = sales.where(F.col("sale_timestamp").isNotNull())
    agg = dated.groupBy(F.col(slice_col).alias("slice"),
                        F.window("sale_timestamp", size, slide).alias("w"), *KEYS).agg(
        F.sum("quantity").cast("bigint").alias("quantity_sum"),
        F.sum("total_amount").alias("revenue_sum"),
        F.sum("unit_price").alias("unit_price_sum"),
        F.count("unit_price").alias("unit_price_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_agg("customer_id").alias("customer_sketch"))
    return agg.select("slice", *_bounds(), *KEYS, "quantity_sum", "revenue_sum",
                      "unit_price_sum", "unit_price_count", "row_count", "customer_sketch")


def merge_sales_states(partials: DataFrame) -> DataFrame:
    """Merge partial window states into final window metrics."""
    agg = partials.groupBy("window_start", "window_end", *KEYS).agg(
        F.sum("quantity_sum").cast("bigint").alias("total_quantity"),
        F.sum("revenue_sum").alias("total_revenue"),
        F.sum("row_count").cast("bigint").alias("transaction_count"),
        F.sum("unit_price_sum").alias("_p"),
        F.sum("unit_price_count").alias("_n"),
        F.hll_union_agg("customer_sketch", True).alias("_sketch"))
    return agg.select("window_start", "window_end", *KEYS, "total_quantity", "total_revenue",
                      "transaction_count", ratio("_p", "_n").alias("avg_unit_price"),
                      F.hll_sketch_estimate("_sketch").cast("bigint").alias("unique_customers"))
