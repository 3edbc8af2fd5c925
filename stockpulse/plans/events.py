"""Reports over the broker message table: each function reads the tables under
``root`` and returns one result as a DataFrame.

These are the batch forms of the streaming jobs' operators; the same operator
functions run inside the streaming pipelines of ``stockpulse.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.common import DEFAULT_AS_OF, as_timestamp, severity_rank
from stockpulse.operators import alerts as A
from stockpulse.operators import dashboard as B
from stockpulse.operators import events as E
from stockpulse.operators import parsing as P
from stockpulse.operators import quality as Q
from stockpulse.operators import windows as W
from stockpulse.session import run_dir
from stockpulse.sources.sinks import append_run, read_json_report, write_json_report
from stockpulse.sources.warehouse import Warehouse



def _messages(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).messages


def normalize_sales(spark, root):
    """Producer-form sales as typed rows named ``sale_id`` and ``sale_timestamp``."""
    return P.normalize_sales(_messages(spark, root))


def _before(as_of, span: str):
    return as_timestamp(as_of) - F.expr(f"INTERVAL {span}")


def recent_sales(spark, root, as_of=DEFAULT_AS_OF, span: str = "1 hour"):
    """Producer-form sales made at most ``span`` before ``as_of``."""
    return P.normalize_sales(_messages(spark, root), _before(as_of, span))


def _recent_sales_windows(spark, root, as_of, span: str = "1 hour"):
    """Sales window metrics, complete for windows that start at most ``span`` before ``as_of``."""
    return W.sales_window_metrics(recent_sales(spark, root, as_of, span), exact=True)


def _recent_stock_windows(spark, root, as_of, span: str = "1 hour"):
    return W.stock_window_metrics(P.stock_snapshots(_messages(spark, root), _before(as_of, span)))


def normalize_movements(spark, root):
    """Inventory-topic objects with a non-null ``inventory_id`` as movement rows."""
    return P.normalize_movements(_messages(spark, root))


def parse_sale_snapshots(spark, root):
    """Sales-topic objects read with the snapshot schema; rows need a ``sale_id``."""
    return P.parse_sale_snapshots(_messages(spark, root))


def parse_stock_snapshots(spark, root):
    """Inventory-topic objects read with the stock-level snapshot schema."""
    return P.parse_stock_snapshots(_messages(spark, root))


def dead_letter_messages(spark, root):
    """Main-topic messages that are not a JSON object, with the raw value and a reason."""
    return P.dead_letters(_messages(spark, root))


def required_field_filter(spark, root):
    """Main-topic objects naming every required key of their topic (values unchecked)."""
    return P.required_field_filter(_messages(spark, root))


def _checked(result: DataFrame, table: str) -> DataFrame:
    """Store a validation result and keep the invalid messages aside with
    their error in their own table; returns the stored result."""
    stored = append_run(result, f"{table}_checks")
    append_run(stored.where(~F.col("is_valid")), f"invalid_{table}")
    return stored


def validate_sale_messages(spark, root):
    """Check each sales-topic object against the sale rules; first failure wins."""
    return _checked(P.validate_sales(_messages(spark, root)), "sale_messages")


def validate_movement_messages(spark, root):
    """Check each inventory-topic object against the movement rules."""
    return _checked(P.validate_movements(_messages(spark, root)), "movement_messages")


def topic_replay_batch(spark, root):
    """Bounded replay of the main topics: compact-form fields of every object as text, with broker
    metadata."""
    return P.topic_replay(_messages(spark, root))


def event_audit_log(spark, root):
    """The audit log of one batch run, appended to the audit table with the
    run's processing batch recorded on every row."""
    m = _messages(spark, root)
    audit = E.audit_log(P.normalize_sales(m), P.normalize_movements(m))
    stored = append_run(audit.withColumn("processing_batch", F.lit("batch")), "audit_log")
    return stored.drop("processing_batch")


def enrich_sale_messages(spark, root):
    """Fill price, region and category of sales from the catalogs and recompute the total."""
    w = Warehouse(spark, root)
    return E.enrich_sales(P.normalize_sales(w.messages), w.products, w.stores)


def event_publish(spark, root):
    """Re-publish valid events: written as key/value byte messages to a folder (a broker sink
    takes the same two columns) and returned as text."""
    return E.publish_events(_messages(spark, root))


def sales_anomaly_scores(spark, root, z: float = 3.0):
    """Score each sale against the mean and sample spread of its key's current and ``preceding``
    earlier amounts; flag scores above ``z``."""
    scored = A.sales_anomaly_scores(normalize_sales(spark, root), z=z)
    return scored.select("partition", "offset", "sale_id", "store_id", "product_id",
                         "sale_timestamp", "total_amount", "moving_avg", "std_dev",
                         "anomaly_score", "is_anomaly")


def sales_spike_alerts(spark, root, z: float = 3.0):
    """Sales whose amount lies more than z sample deviations from the mean of the key's last ten
    amounts, as alerts."""
    scored = A.sales_anomaly_scores(normalize_sales(spark, root), z=z)
    return A.sales_spike_alerts(scored).drop("topic")


def high_value_sale_alerts(spark, root, limit: float = 1000):
    """Sales whose total exceeds ``limit`` (strictly) as HIGH_VALUE_SALE alerts."""
    return A.high_value_alerts(normalize_sales(spark, root), limit).drop("topic")


def stock_level_alerts(spark, root):
    """Out-of-stock, low, rapid-depletion and overstock alerts on snapshots."""
    return A.stock_level_alerts(parse_stock_snapshots(spark, root)).drop("topic")


def stock_threshold_alerts(spark, root):
    """Stateless alerts on movement levels: out of stock, low, overstocked."""
    return A.stock_threshold_alerts(normalize_movements(spark, root)).drop("topic")


def unified_alert_feed(spark, root):
    """The alert feed, appended to the shared alert table."""
    m = _messages(spark, root)
    return append_run(A.unified_alerts(P.normalize_sales(m), P.normalize_movements(m)),
                      "alerts")


def restock_alerts(spark, root, as_of=DEFAULT_AS_OF):
    """Store-product pairs whose latest movement level is at most ``low``."""
    return A.restock_alerts(normalize_movements(spark, root), as_of)


def price_change_apply(spark, root):
    """Apply each product's latest price change to its catalog price."""
    w = Warehouse(spark, root)
    return A.apply_price_changes(P.price_changes(w.messages), w.products)


def stock_ledger(spark, root):
    """Running, never-negative stock level per (store, product)."""
    m = _messages(spark, root)
    return A.stock_ledger(P.movement_events(m), P.normalize_sales(m))


def sales_window_metrics(spark, root, exact: bool = True):
    """Sliding sales metrics: units, revenue, mean price, sales, distinct customers."""
    return W.sales_window_metrics(normalize_sales(spark, root), exact=exact)


def stock_window_metrics(spark, root):
    """Sliding stock-level metrics from level snapshots."""
    return W.stock_window_metrics(P.stock_snapshots(_messages(spark, root)))


def movement_window_metrics(spark, root):
    """Sliding stock metrics from movement messages, status at a fixed low mark."""
    return W.movement_window_metrics(normalize_movements(spark, root))


def stock_turnover_windows(spark, root):
    """Thirty-minute stock turnover metrics: mean, volatility, updates, low share."""
    return W.turnover_window_metrics(parse_stock_snapshots(spark, root))


def realtime_dashboard(spark, root, exact: bool = True):
    """Live per (store, product) totals summed over the sliding sales windows."""
    sales = normalize_sales(spark, root)
    return B.realtime_dashboard(W.sales_window_metrics(sales, exact=exact), sales, exact=exact)


def realtime_sales_by_name(spark, root):
    """Live totals by store name and product name."""
    w = Warehouse(spark, root)
    return B.realtime_sales_by_name(realtime_dashboard(spark, root), w.stores, w.products)


def _named_alerts(alerts: DataFrame, stores: DataFrame, products: DataFrame, as_of):
    recent = alerts.where(F.col("alert_timestamp") >= as_timestamp(as_of) - F.expr("INTERVAL 1 HOUR"))
    return (recent.join(stores.select("store_id", "store_name"), "store_id")
            .join(products.select(F.col("sku").alias("product_id"), "product_name"),
                  "product_id"))


def active_stock_alerts(spark, root, as_of=DEFAULT_AS_OF):
    """Stock level alerts on snapshots with store and product names, most severe
    and newest first."""
    w = Warehouse(spark, root)
    df = _named_alerts(A.stock_level_alerts(P.parse_stock_snapshots(w.messages)), w.stores,
                       w.products, as_of)
    return (df.orderBy(F.desc(severity_rank("alert_severity")), F.desc("alert_timestamp"),
                       "alert_id")
            .select("partition", "offset", "alert_id", "store_name", "product_name",
                    "alert_type", "alert_severity", F.col("current_value").alias("current_stock"),
                    "prev_stock", "stock_change", "stock_change_rate", "alert_timestamp"))


def streaming_active_alerts(spark, root, as_of=DEFAULT_AS_OF):
    """High-value sale alerts and stock threshold alerts in one feed, duplicates kept."""
    w = Warehouse(spark, root)
    since = _before(as_of, "1 hour")
    feed = A.unified_alerts(P.normalize_sales(w.messages, since), P.normalize_movements(w.messages, since))
    df = _named_alerts(feed, w.stores, w.products, as_of)
    return (df.orderBy(F.desc(severity_rank("alert_severity")), F.desc("alert_timestamp"),
                       "alert_id")
            .select("topic", "partition", "offset", "alert_id", "alert_type", "alert_severity",
                    "store_name", "product_name", "current_value", "threshold_value",
                    "alert_message", "alert_timestamp"))


def streaming_dashboard(spark, root, as_of=DEFAULT_AS_OF):
    """Last hour of sales and stock window metrics in one feed."""
    return B.streaming_dashboard(_recent_sales_windows(spark, root, as_of),
                                 _recent_stock_windows(spark, root, as_of), as_of)


def event_data_quality(spark, root, as_of="2026-03-31 23:59:59"):
    """Per event type for the day of the as-of time: audit rows, valid and empty payloads, first
    and last event, mean broker lag."""
    messages, day = _messages(spark, root), F.date_trunc("day", as_timestamp(as_of))
    today = E.audit_log(P.normalize_sales(messages, day), P.normalize_movements(messages, day))
    ok = F.col("payload").isNotNull() & (F.col("payload") != "")
    lag = (F.unix_micros("broker_timestamp") - F.unix_micros("event_timestamp")) / 1e6
    return today.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(ok).alias("valid_payloads"),
        F.count_if(~ok).alias("empty_payloads"),
        F.min("event_timestamp").alias("earliest_event"),
        F.max("event_timestamp").alias("latest_event"),
        F.avg(lag).alias("avg_processing_lag_seconds"))


def latest_sales_windows(spark, root, k: int = 10):
    """The k newest sales window rows."""
    return B.latest_sales_windows(sales_window_metrics(spark, root), k)


def stock_exceptions(spark, root, k: int = 10):
    """The k newest stock window rows whose status is not IN_STOCK."""
    return B.stock_exceptions(stock_window_metrics(spark, root), k)


def hourly_store_sales(spark, root, as_of=DEFAULT_AS_OF):
    """Per store over the last hour of sales windows, highest revenue first."""
    return B.hourly_store_sales(_recent_sales_windows(spark, root, as_of), as_of)


def store_stock_status(spark, root, as_of=DEFAULT_AS_OF):
    """Per store over the last hour of stock windows."""
    return B.store_stock_status(_recent_stock_windows(spark, root, as_of), as_of)


def top_products_with_stock(spark, root, as_of=DEFAULT_AS_OF, k: int = 20):
    """The k highest-revenue sales windows of the last day with the stock windows of the same
    store and product."""
    w = Warehouse(spark, root)
    return B.top_products_with_stock(_recent_sales_windows(spark, root, as_of, "1 day"),
                                     stock_window_metrics(spark, root), w.products, as_of, k)


def hourly_business_report(spark, root, as_of=DEFAULT_AS_OF):
    """The hourly report, appended to the hourly report table."""
    return append_run(B.hourly_business_report(recent_sales(spark, root, as_of), as_of),
                      "hourly_reports")


def check_freshness(spark, root, as_of=DEFAULT_AS_OF):
    """Recent volume, active stores, newest event and its lag behind ``as_of``."""
    return Q.check_freshness(recent_sales(spark, root, as_of), as_of)


def check_completeness(spark, root, as_of=DEFAULT_AS_OF):
    """Per catalog store, last-hour sale count with first and last record."""
    return Q.check_completeness(recent_sales(spark, root, as_of), Warehouse(spark, root).stores, as_of)


def check_consistency(spark, root, as_of=DEFAULT_AS_OF):
    """Last-hour sales with non-positive quantity, price or total."""
    return Q.check_consistency(recent_sales(spark, root, as_of), as_of)


def quality_report(spark, root, as_of=DEFAULT_AS_OF, out: str | None = None):
    """The last-hour profile, saved as a JSON report and returned."""
    report = Q.quality_report(recent_sales(spark, root, as_of), as_of)
    path = out or f"{run_dir(spark, 'quality_report')}/report"
    write_json_report(report, path)
    return read_json_report(spark, path, report.schema)


def recent_activity(spark, root, as_of=DEFAULT_AS_OF, span: str = "1 hour"):
    """Liveness summary: recent sales and recent metric windows."""
    sales = recent_sales(spark, root, as_of, span)
    return Q.recent_activity(sales, W.sales_window_metrics(sales), as_of, span)


def metric_invariants(spark, root, as_of=DEFAULT_AS_OF):
    """Four invariant counts over the window metrics that must all be zero."""
    return Q.metric_invariants(sales_window_metrics(spark, root),
                               stock_window_metrics(spark, root), as_of)


def late_arrival_report(spark, root):
    """Per topic and broker hour: late and early arrivals relative to payload time."""
    return Q.late_arrival_report(_messages(spark, root))


def merged_sales_states(spark, root):
    """Partial states per broker partition, stored as a table, then merged."""
    from stockpulse.sources.sinks import write_table
    partials = W.sales_partial_states(normalize_sales(spark, root), "partition")
    stored = write_table(partials, "sales_partial_states")
    return W.merge_sales_states(stored)
