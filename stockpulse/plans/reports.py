"""Warehouse reports: each function reads the star schema under ``root`` and
returns one report as a DataFrame (nothing is collected)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.common import DEFAULT_AS_OF, DEFAULT_AS_OF_DATE
from stockpulse.operators import dashboard as B
from stockpulse.operators import kpis as K
from stockpulse.operators import planning as N
from stockpulse.operators import quality as Q
from stockpulse.operators import views as V
from stockpulse.sources.sinks import append_run
from stockpulse.sources.warehouse import Warehouse


def daily_sales_kpis(spark: SparkSession, root: str, exact: bool = True) -> DataFrame:
    """Daily sales KPIs per (day, store, region, product, category, brand)."""
    w = Warehouse(spark, root)
    return K.daily_sales_kpis(w.sales, w.products, w.stores, exact=exact)


def latest_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one newest observation per (store, product): greatest ``last_updated``, then
    greatest ``inventory_id``."""
    return K.latest_inventory(Warehouse(spark, root).inventory_stored)


def inventory_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Stock health per (store, category, brand) over the newest observations."""
    w = Warehouse(spark, root)
    return K.inventory_kpis(K.latest_inventory(w.inventory_stored), w.products)


def product_ranking(spark: SparkSession, root: str, exact: bool = True) -> DataFrame:
    """All-time product ranking by revenue and units with a combined score."""
    w = Warehouse(spark, root)
    return K.product_ranking(w.sales, w.products, exact=exact)


def store_ranking(spark: SparkSession, root: str, exact: bool = True) -> DataFrame:
    """All-time store ranking by revenue and revenue per square foot."""
    w = Warehouse(spark, root)
    return K.store_ranking(w.sales, w.stores, exact=exact)


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Products with revenue rank <= k, ties at the cut included."""
    w = Warehouse(spark, root)
    return K.top_products(w.sales, w.products, k)


def top_stores(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Stores with revenue rank <= k, ties at the cut included."""
    w = Warehouse(spark, root)
    return K.top_stores(w.sales, w.stores, k)


def batch_result_record(spark: SparkSession, root: str, period: str = "DAILY_REPORT") -> DataFrame:
    """The run record, appended to the batch results table."""
    w = Warehouse(spark, root)
    return append_run(K.batch_result_record(w.sales, w.inventory_stored, period),
                      "batch_results")


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily units, revenue, profit and distinct sales per (date_key, store, product)."""
    return V.daily_sales_summary(Warehouse(spark, root).sales)


def current_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every observation tied at the newest ``last_updated`` of its (store, product)."""
    return V.current_inventory(Warehouse(spark, root).inventory_stored)


def product_performance(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE,
                        days: int = 30) -> DataFrame:
    """Units, revenue, profit and margin per product over the last ``days``."""
    w = Warehouse(spark, root)
    return V.product_performance(w.sales_stored, w.products, as_of, days)


def store_performance(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE,
                      days: int = 7) -> DataFrame:
    """Distinct sales, revenue, profit and mean sale value per store, last ``days``."""
    w = Warehouse(spark, root)
    return V.store_performance(w.sales_stored, w.stores, as_of, days)


def low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current rows at or below their reorder point, with names and a level."""
    w = Warehouse(spark, root)
    return V.low_stock_alerts(V.current_inventory(w.inventory_stored), w.stores, w.products)


def ml_predictions_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE) -> DataFrame:
    """Stored forecasts dated ``as_of`` or later, with store and product names."""
    w = Warehouse(spark, root)
    return V.ml_predictions_summary(w.predictions, w.stores, w.products, as_of)


def model_performance(spark: SparkSession, root: str) -> DataFrame:
    """Registered models with four metrics pulled out of their JSON as text."""
    return V.model_performance(Warehouse(spark, root).registry)


def inventory_turnover_analysis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE,
                                days: int = 30) -> DataFrame:
    """Stock level against units sold per (store name, product name, category)."""
    w = Warehouse(spark, root)
    return V.inventory_turnover_analysis(w.inventory_stored, w.sales_stored, w.stores, w.products,
                                         as_of, days)


def customer_behavior(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE,
                      days: int = 90) -> DataFrame:
    """Per-customer activity over the last ``days``; anonymous sales left out."""
    return V.customer_behavior(Warehouse(spark, root).sales_stored, as_of, days)


def seasonal_sales_patterns(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE,
                            days: int = 365) -> DataFrame:
    """Sales by month, weekday (Monday = 1), weekend flag, category and region."""
    w = Warehouse(spark, root)
    return V.seasonal_sales_patterns(w.sales_stored, w.products, w.stores, as_of, days)


def store_comparison(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE,
                     days: int = 30) -> DataFrame:
    """Stores compared by (name, region, type, area) over the last ``days``."""
    w = Warehouse(spark, root)
    return V.store_comparison(w.sales_stored, w.stores, as_of, days)


def category_performance(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE,
                         days: int = 30) -> DataFrame:
    """Per (category, sub-category) over the last ``days``."""
    w = Warehouse(spark, root)
    return V.category_performance(w.sales_stored, w.products, as_of, days)


def job_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Status changes recorded in the last day, newest first."""
    return V.job_status(Warehouse(spark, root).job_runs, as_of)


def job_run_log(spark: SparkSession, root: str) -> DataFrame:
    """One current row per job: the newest status row, a final status winning over RUNNING, with
    the earliest start time."""
    return Q.job_run_log(Warehouse(spark, root).job_runs)


def top_sellers_today(spark: SparkSession, root: str, as_of="2026-03-31 23:59:59",
                      k: int = 10) -> DataFrame:
    """The k best-selling product names since midnight of ``as_of`` by revenue."""
    w = Warehouse(spark, root)
    return B.top_sellers_today(w.sales_stored, w.products, as_of, k)


def sales_measures(spark: SparkSession, root: str, by=("date_key",)) -> DataFrame:
    """Revenue, sale count, distinct customers, margin fraction and mean sale."""
    w = Warehouse(spark, root)
    return B.sales_measures(w.sales, w.stores, w.products, list(by))


def inventory_measures(spark: SparkSession, root: str, by=("store_key",)) -> DataFrame:
    """Total stock, low-stock rows and turnover against units sold, per ``by``."""
    w = Warehouse(spark, root)
    return B.inventory_measures(w.inventory, w.sales, list(by))


def revenue_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue against the same month a year before, as a growth fraction."""
    return B.revenue_yoy(Warehouse(spark, root).sales)


def running_revenue(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Daily revenue and its running total over the selected dates."""
    return B.running_revenue(Warehouse(spark, root).sales, start=start, end=end)


def scoped_sales(spark: SparkSession, root: str, principal: str | None = None) -> DataFrame:
    """Sales visible to ``principal``; by default the first principal of the
    grants table in name order, so the report always has a subject."""
    w = Warehouse(spark, root)
    scopes = w.user_scopes
    if principal is None:
        first = scopes.agg(F.min("principal").alias("principal"))
        return B.scoped_sales(w.sales_stored, w.stores, scopes.join(first, "principal"))
    return B.scoped_sales(w.sales_stored, w.stores, scopes.where(F.col("principal") == principal))


def inventory_health(spark: SparkSession, root: str) -> DataFrame:
    """Per store name: current rows and how many are LOW or CRITICAL."""
    w = Warehouse(spark, root)
    return B.inventory_health(V.current_inventory(w.inventory_stored), w.stores)


def customer_insights(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE,
                      min_spent: float = 100) -> DataFrame:
    """Customers whose spend is above ``min_spent``."""
    w = Warehouse(spark, root)
    return B.customer_insights(V.customer_behavior(w.sales_stored, as_of, 90), min_spent)


def fact_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per fact table (stored rows, copies included)."""
    w = Warehouse(spark, root)
    return Q.fact_profile(w.sales_stored, w.inventory_stored)


def partition_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and date range per fact table and month of its date key."""
    w = Warehouse(spark, root)
    return Q.partition_profile(w.sales_stored, w.inventory_stored)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, stored size, last change and HAS_DATA / EMPTY status per table."""
    return Q.table_profile(spark, root)


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows for every date spanned by the sales fact."""
    from stockpulse.operators.calendar import dates_spanned
    return dates_spanned(Warehouse(spark, root).sales_stored)



def store_product_stock_turnover_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily units sold per store and product against that day's closing stock."""
    w = Warehouse(spark, root)
    return K.daily_stock_turnover(w.sales, w.inventory)


def store_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """ABC class of every product per store, by share of the store's net revenue."""
    return K.store_abc_classes(Warehouse(spark, root).sales)


def sales_velocity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE) -> DataFrame:
    """Seven- and thirty-day sales rates and days of supply per store and product."""
    w = Warehouse(spark, root)
    return K.sales_velocity(w.sales_stored, w.inventory_stored, as_of)


def stock_availability(spark: SparkSession, root: str) -> DataFrame:
    """In-stock rate, out-of-stock and low-stock days per store and product."""
    w = Warehouse(spark, root)
    return K.stock_availability(K.daily_stock_turnover(w.sales, w.inventory))


def restock_recency(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE) -> DataFrame:
    """Restock count, newest restock and days since it per store and product."""
    return K.restock_recency(Warehouse(spark, root).inventory, as_of)


def customer_segments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE) -> DataFrame:
    """Customers scored 1 to 5 by how recently, how often and for how much they bought."""
    return N.customer_segments(Warehouse(spark, root).sales, as_of)


def forecast_accuracy(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE) -> DataFrame:
    """Errors of stored demand forecasts against later sales, per model version and product."""
    w = Warehouse(spark, root)
    return N.forecast_accuracy(w.predictions, w.sales, as_of)


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every stock count against the one before it less the sales in between, with the value lost."""
    w = Warehouse(spark, root)
    return N.stock_reconciliation(w.inventory_stored, w.sales, w.products)
