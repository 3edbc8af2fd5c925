"""Dashboard queries and measures.

Measures take the grouping columns ``by`` because a dashboard measure has no
fixed grain: the same function serves the day, week, month, store and region
breakdowns of a report page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.common import (DEFAULT_AS_OF, as_date, as_timestamp, avg_double,
                                         non_empty, ratio, start_of_day)
from stockpulse.sources.warehouse import unique_sales



def top_sellers_today(sales: DataFrame, products: DataFrame, as_of="2026-03-31 23:59:59",
                      k: int = 10) -> DataFrame:
    """The k best-selling product names since midnight of ``as_of`` by revenue."""
    # Filter stored sales first so the time predicate reaches the scan; copies
    # are whole-row duplicates and are removed afterwards.
    today = unique_sales(sales.where(F.col("transaction_time")
                                     >= start_of_day(as_timestamp(as_of))))
    per_key = today.groupBy("product_key").agg(F.count(F.lit(1)).alias("n"),
                                               F.sum("revenue").alias("rev"))
    named = per_key.join(products.select("product_key", "product_name"), "product_key")
    agg = named.groupBy("product_name").agg(F.sum("n").alias("transactions"),
                                            F.sum("rev").cast("decimal(20,2)").alias("revenue"))
    return agg.orderBy(F.desc("revenue"), "product_name").limit(k)


def sales_measures(sales: DataFrame, stores: DataFrame, products: DataFrame,
                   by=("date_key",)) -> DataFrame:
    """Revenue, sale count, distinct customers, margin fraction and mean sale."""
    by = list(by)
    df = sales
    store_cols = [c for c in by if c in stores.columns and c not in sales.columns]
    product_cols = [c for c in by if c in products.columns and c not in sales.columns]
    if store_cols:
        df = df.join(stores.select("store_key", *store_cols), "store_key", "left")
    if product_cols:
        df = df.join(products.select("product_key", *product_cols), "product_key", "left")
    agg = df.groupBy(*by).agg(
        F.sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct(non_empty("customer_id")).alias("total_customers"),
        F.sum("profit").alias("_profit"),
        avg_double("revenue").alias("avg_transaction_value"))
    return agg.select(*by, "total_revenue", "total_transactions", "total_customers",
                      ratio("_profit", "total_revenue").alias("profit_margin"),
                      "avg_transaction_value")


def inventory_measures(inventory: DataFrame, sales: DataFrame, by=("store_key",)) -> DataFrame:
    """Total stock, low-stock rows and turnover against units sold, per ``by``.

    Both facts are aggregated to the grain first and then joined, so the join
    never multiplies stock rows by sales.
    """
    by = list(by)
    q = F.col("quantity_on_hand")
    stock = inventory.groupBy(*by).agg(
        F.sum(q).cast("bigint").alias("current_stock_level"),
        F.count_if(q <= F.col("reorder_point")).alias("low_stock_items"),
        avg_double(q).alias("avg_stock_level"))
    sold = sales.groupBy(*by).agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    df = stock.join(sold, by, "left").withColumn(
        "units_sold", F.coalesce("units_sold", F.lit(0)).cast("bigint"))
    return df.select(*by, "current_stock_level", "low_stock_items", "avg_stock_level",
                     "units_sold", ratio("units_sold", "avg_stock_level").alias("stock_turnover"))


def revenue_yoy(sales: DataFrame) -> DataFrame:
    """Monthly revenue against the same month a year before, as a growth fraction.

    The prior month is matched by date through a self-join on the month shifted
    by twelve, so gaps in the history never pair the wrong months.
    """
    monthly = (sales.groupBy(F.trunc("date_key", "month").alias("month_start"))
               .agg(F.sum("revenue").alias("revenue")))
    prior = monthly.select(F.add_months("month_start", 12).alias("month_start"),
                           F.col("revenue").alias("prior_revenue"))
    df = monthly.join(prior, "month_start", "left")
    return df.select("month_start", "revenue", "prior_revenue",
                     ratio(F.col("revenue") - F.col("prior_revenue"), "prior_revenue")
                     .alias("revenue_yoy"))


def running_revenue(sales: DataFrame, by=(), start=None, end=None) -> DataFrame:
    """Daily revenue and its running total over the selected dates.

    The running sum runs over one row per day (a calendar-bounded table), after
    the sales have been reduced to daily totals.
    """
    by = list(by)
    s = sales
    if start is not None:
        s = s.where(F.col("date_key") >= as_date(start))
    if end is not None:
        s = s.where(F.col("date_key") <= as_date(end))
    daily = s.groupBy(*by, "date_key").agg(F.sum("revenue").alias("daily_revenue"))
    w = Window.partitionBy(*by).orderBy("date_key") if by else Window.orderBy("date_key")
    w = w.rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(*by, "date_key", "daily_revenue",
                        F.sum("daily_revenue").over(w).cast("decimal(20,2)")
                        .alias("running_revenue"))


def scoped_sales(sales: DataFrame, stores: DataFrame, grants: DataFrame) -> DataFrame:
    """Sales rows a user may see, given that user's rows of the grants table.

    Store managers see their store, regional managers every store of their
    region, executives everything (including sales of unknown stores). Visible
    store keys are matched with a semi join, so overlapping grants never repeat
    a sale, while stored copies stay as stored.
    """
    role = F.col("role")
    by_store = (grants.where(role == "store_manager").select("store_id")
                .join(stores.select("store_key", "store_id"), "store_id").select("store_key"))
    by_region = (grants.where(role == "regional_manager").select("region")
                 .join(stores.select("store_key", "region"), "region").select("store_key"))
    scoped = sales.join(by_store.unionByName(by_region), "store_key", "left_semi")
    # A global count is exactly one row, so broadcasting it is bounded.
    execs = F.broadcast(grants.where(role == "executive")
                        .agg(F.count(F.lit(1)).alias("_execs")))
    everything = sales.crossJoin(execs).where(F.col("_execs") > 0).drop("_execs")
    only_scoped = scoped.crossJoin(execs).where(F.col("_execs") == 0).drop("_execs")
    return everything.unionByName(only_scoped)


def inventory_health(current: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store name: current rows and how many are LOW or CRITICAL."""
    df = current.join(stores.select("store_key", "store_name"), "store_key")
    s = F.col("stock_status")
    return df.groupBy("store_name").agg(F.count(F.lit(1)).alias("total_products"),
                                        F.count_if(s == "LOW").alias("low_stock"),
                                        F.count_if(s == "CRITICAL").alias("critical_stock"))


def customer_insights(behavior: DataFrame, min_spent: float = 100) -> DataFrame:
    """Customers whose spend is above ``min_spent``."""
    return (behavior.where(F.col("total_spent") > F.lit(min_spent))
            .select("customer_id", "shopping_days", "total_spent", "avg_transaction_value",
                    "unique_products_purchased"))


# --- queries over streaming window metrics -------------------------------------------

def latest_sales_windows(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k newest sales window rows."""
    return (metrics.orderBy(F.desc("window_start"), F.col("store_id").asc_nulls_last(),
                            F.col("product_id").asc_nulls_last())
            .select("window_start", "window_end", "store_id", "product_id", "total_revenue",
                    "transaction_count")
            .limit(k))


def stock_exceptions(stock_metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k newest stock window rows whose status is not IN_STOCK."""
    return (stock_metrics.where(F.col("stock_status") != "IN_STOCK")
            .orderBy(F.desc("window_start"), F.col("store_id").asc_nulls_last(),
                     F.col("product_id").asc_nulls_last())
            .select("window_start", "window_end", "store_id", "product_id", "latest_stock",
                    "reorder_level", "stock_status", "stock_percentage")
            .limit(k))


def hourly_store_sales(metrics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per store over the last hour of sales windows, highest revenue first."""
    recent = metrics.where(F.col("window_start") >= as_timestamp(as_of) - F.expr("INTERVAL 1 HOUR"))
    return (recent.groupBy("store_id")
            .agg(F.sum("total_revenue").alias("hourly_revenue"),
                 F.sum("transaction_count").cast("bigint").alias("hourly_transactions"),
                 F.avg("avg_unit_price").alias("avg_price"))
            .orderBy(F.desc("hourly_revenue"), "store_id"))


def store_stock_status(stock_metrics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per store over the last hour of stock windows."""
    recent = stock_metrics.where(F.col("window_start") >= as_timestamp(as_of) - F.expr("INTERVAL 1 HOUR"))
    s = F.col("stock_status")
    return (recent.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.count_if(s == "OUT_OF_STOCK").alias("out_of_stock"),
                 F.count_if(s == "LOW_STOCK").alias("low_stock"),
                 F.avg("stock_percentage").alias("avg_stock_level"))
            .orderBy(F.desc("out_of_stock"), "store_id"))


def top_products_with_stock(sales_metrics: DataFrame, stock_metrics: DataFrame,
                            products: DataFrame, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The k highest-revenue sales windows of the last day paired with every
    stock window of the same store and product.

    Pairs are not all built. Every sales window that has a stock window and a
    product gives at least one pair, and pairs are ordered by their sales window
    first, so the first k pairs come from the first k such sales windows: those
    are picked with a distributed top-k before the join. The k chosen windows
    are broadcast, so the stock windows are not shuffled; each stock window
    meets at most k sales windows, and the pairs stream into a top-k of size k
    per task, so nothing larger than k rows is held anywhere.
    """
    keys = ["store_id", "product_id"]
    recent = (sales_metrics.where(F.col("window_start") >= as_timestamp(as_of) - F.expr("INTERVAL 1 DAY"))
              .select(*keys, F.col("window_start").alias("sales_window_start"),
                      "total_revenue", "transaction_count"))
    sku = products.select(F.col("sku").alias("product_id"), "product_name", "category")
    stock = stock_metrics.select(*keys, F.col("window_start").alias("stock_window_start"),
                                 "latest_stock", "stock_status")
    stocked = stock.select(*keys).distinct()
    order = [F.desc("total_revenue"), F.desc("sales_window_start"),
             F.col("store_id").asc_nulls_last(), F.col("product_id").asc_nulls_last()]
    top = (recent.join(stocked, keys, "left_semi").join(sku, "product_id")
           .orderBy(*order).limit(k))
    pairs = stock.join(F.broadcast(top), keys)
    return (pairs.orderBy(*order, F.desc("stock_window_start"))
            .select("product_name", "category", "store_id", "product_id", "sales_window_start",
                    "total_revenue", "transaction_count", "stock_window_start", "latest_stock",
                    "stock_status")
            .limit(k))


def realtime_dashboard(metrics: DataFrame, sales: DataFrame, exact: bool = False) -> DataFrame:
    """Live per (store, product) totals summed over the sliding sales windows.

    Window totals are summed as they are, so each sale counts once per window
    holding it; the mean price and distinct customers come from the sales.
    """
    keys = ["store_id", "product_id"]
    win = metrics.groupBy(*keys).agg(
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        F.max("window_start").alias("last_window_start"))
    dated = sales.where(F.col("sale_timestamp").isNotNull())
    per_sale = dated.groupBy(*keys).agg(
        (F.count_distinct("customer_id") if exact else F.approx_count_distinct("customer_id"))
        .cast("bigint").alias("unique_customers"),
        F.avg("unit_price").alias("avg_unit_price"))
    # A NULL store or product id is a group of its own, so match keys null-safely.
    side = per_sale.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "unique_customers",
                           "avg_unit_price")
    cond = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys]
    df = win.join(side, cond, "left")
    return df.select(*keys, "total_quantity", "total_revenue", "transaction_count",
                     "unique_customers", "avg_unit_price", "last_window_start")


def realtime_sales_by_name(dashboard: DataFrame, stores: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Live totals by store name and product name."""
    df = (dashboard.join(stores.select("store_id", "store_name"), "store_id")
          .join(products.select(F.col("sku").alias("product_id"), "product_name"),
                "product_id"))
    return df.groupBy("store_name", "product_name").agg(
        F.sum("total_quantity").cast("bigint").alias("total_sold"),
        F.sum("total_revenue").alias("revenue"),
        F.sum("transaction_count").cast("bigint").alias("transactions"))


def hourly_business_report(sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row for the last hour of raw sales, stamped with the hour of ``as_of``."""
    t = as_timestamp(as_of)
    recent = sales.where(F.col("sale_timestamp") >= t - F.expr("INTERVAL 1 HOUR"))
    return recent.agg(
        F.count(F.lit(1)).alias("hourly_transactions"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("hourly_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.avg("total_amount").alias("avg_transaction_value"),
    ).select(F.date_trunc("hour", t).alias("report_time"), "hourly_transactions",
             "hourly_revenue", "unique_customers", "avg_transaction_value")


def streaming_dashboard(sales_metrics: DataFrame, stock_metrics: DataFrame,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last hour of sales and stock window metrics in one feed."""
    since = as_timestamp(as_of) - F.expr("INTERVAL 1 HOUR")
    s = sales_metrics.where(F.col("window_start") >= since).select(
        F.lit("SALES").alias("metric_type"), "window_start", "window_end", "store_id",
        "product_id", F.col("total_quantity").cast("bigint").alias("total_quantity"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"))
    i = stock_metrics.where(F.col("window_start") >= since).select(
        F.lit("INVENTORY").alias("metric_type"), "window_start", "window_end", "store_id",
        "product_id", F.col("latest_stock").cast("bigint").alias("total_quantity"),
        F.lit(0.0).alias("total_revenue"),
        F.col("update_count").cast("bigint").alias("transaction_count"),
        F.lit(0).cast("bigint").alias("unique_customers"))
    return s.unionByName(i)
