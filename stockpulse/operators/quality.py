"""Data quality checks, profiles and the job status log.

Checks return what they measured and a ``passed`` column instead of raising,
so a scheduler can store the result and decide what a failure means.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.common import DEFAULT_AS_OF, as_timestamp
from stockpulse.sources.warehouse import STAR_TABLES, table_path



def _seconds_between(earlier, later):
    """Seconds from ``earlier`` to ``later`` with microsecond fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def last_span(sales: DataFrame, as_of=DEFAULT_AS_OF, span: str = "1 hour") -> DataFrame:
    return sales.where(F.col("sale_timestamp") >= as_timestamp(as_of) - F.expr(f"INTERVAL {span}"))


def check_freshness(sales: DataFrame, as_of=DEFAULT_AS_OF, max_lag: float = 300) -> DataFrame:
    """Recent volume, active stores, newest event and its lag behind ``as_of``."""
    t = as_timestamp(as_of)
    agg = last_span(sales, as_of).agg(
        F.count(F.lit(1)).alias("recent_sales"),
        F.count_distinct("store_id").alias("active_stores"),
        F.max("sale_timestamp").alias("latest_timestamp"))
    lag = _seconds_between(F.col("latest_timestamp"), t)
    return agg.select("recent_sales", "active_stores", "latest_timestamp",
                      lag.alias("data_lag_seconds"),
                      F.coalesce((F.col("recent_sales") > 0) & (lag <= max_lag), F.lit(False))
                      .alias("passed"))


def check_completeness(sales: DataFrame, stores: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per catalog store, last-hour sale count with first and last record."""
    recent = last_span(sales, as_of).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.min("sale_timestamp").alias("first_record"),
        F.max("sale_timestamp").alias("last_record"))
    catalog = stores.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    df = catalog.join(recent, "store_id", "left")
    n = F.coalesce("sale_count", F.lit(0)).cast("bigint")
    return df.select("store_id", n.alias("sale_count"), "first_record", "last_record",
                     (n == 0).alias("missing"))


def check_consistency(sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last-hour sales with non-positive quantity, price or total."""
    q, p, t = F.col("quantity") <= 0, F.col("unit_price") <= 0, F.col("total_amount") <= 0
    agg = last_span(sales, as_of).agg(
        F.count_if(q).alias("invalid_quantity"),
        F.count_if(p).alias("invalid_price"),
        F.count_if(t).alias("invalid_total"),
        F.count_if(F.coalesce(q, F.lit(False)) | F.coalesce(p, F.lit(False))
                   | F.coalesce(t, F.lit(False))).alias("invalid_rows"))
    return agg.withColumn("passed", F.col("invalid_rows") == 0)


def quality_report(sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last-hour profile of raw sales."""
    t = as_timestamp(as_of)
    agg = last_span(sales, as_of).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("store_id").alias("unique_stores"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.avg("quantity").alias("avg_quantity"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.sum("total_amount").alias("total_revenue"),
        F.min("sale_timestamp").alias("earliest"),
        F.max("sale_timestamp").alias("latest"))
    return agg.withColumn("freshness_seconds", _seconds_between(F.col("latest"), t))


def recent_activity(sales: DataFrame, metrics: DataFrame, as_of=DEFAULT_AS_OF,
                    span: str = "1 hour") -> DataFrame:
    """Liveness summary: recent sales and recent metric windows."""
    since = as_timestamp(as_of) - F.expr(f"INTERVAL {span}")
    s = sales.where(F.col("sale_timestamp") >= since).agg(
        F.count(F.lit(1)).alias("recent_sales"),
        F.count_distinct("store_id").alias("active_stores"),
        F.count_distinct("product_id").alias("active_products"),
        F.max("sale_timestamp").alias("newest_event"))
    m = metrics.where(F.col("window_start") >= since).agg(
        F.count(F.lit(1)).alias("window_rows"),
        F.max("window_start").alias("newest_window_start"))
    return s.crossJoin(m)


STOCK_STATUSES = ("OUT_OF_STOCK", "LOW_STOCK", "IN_STOCK")


def metric_invariants(sales_metrics: DataFrame, stock_metrics: DataFrame,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Four invariant counts over the window metrics that must all be zero."""
    limit = as_timestamp(as_of) + F.expr("INTERVAL 1 DAY")

    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    def bad_window():
        return (F.col("window_start") > F.col("window_end")) | (F.col("window_start") > limit)

    s = sales_metrics.agg(
        F.count_if(blank("store_id")).alias("missing_store"),
        F.count_if(F.col("total_quantity") < 0).alias("negative_quantity"),
        F.lit(0).cast("bigint").alias("unknown_status"),
        F.count_if(bad_window()).alias("bad_window"))
    status_ok = F.coalesce(F.col("stock_status").isin(*STOCK_STATUSES), F.lit(False))
    i = stock_metrics.agg(
        F.count_if(blank("store_id")).alias("missing_store"),
        F.count_if(F.col("latest_stock") < 0).alias("negative_quantity"),
        F.count_if(~status_ok).alias("unknown_status"),
        F.count_if(bad_window()).alias("bad_window"))
    both = s.unionByName(i).agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                  ("missing_store", "negative_quantity", "unknown_status",
                                   "bad_window")])
    long = both.unpivot([], ["missing_store", "negative_quantity", "unknown_status",
                             "bad_window"], "check_name", "violations")
    return long.withColumn("passed", F.col("violations") == 0)


def fact_profile(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """One profile row per fact table (stored rows, copies included)."""
    s = sales.agg(F.lit("fact_sales").alias("table_name"),
                  F.count(F.lit(1)).alias("row_count"),
                  F.count_distinct("sale_id").alias("distinct_ids"),
                  F.min("transaction_time").alias("earliest"),
                  F.max("transaction_time").alias("latest"),
                  F.avg("revenue").cast("double").alias("avg_value"))
    i = inventory.agg(F.lit("fact_inventory").alias("table_name"),
                      F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct("inventory_id").alias("distinct_ids"),
                      F.min("last_updated").alias("earliest"),
                      F.max("last_updated").alias("latest"),
                      F.avg("quantity_on_hand").cast("double").alias("avg_value"))
    return s.unionByName(i)


def partition_profile(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows and date range per fact table and month of its date key."""
    def prof(df, name):
        return (df.groupBy(F.date_format("date_key", "yyyyMM").alias("yyyymm"))
                .agg(F.count(F.lit(1)).alias("row_count"), F.min("date_key").alias("min_date"),
                     F.max("date_key").alias("max_date"))
                .select(F.lit(name).alias("table_name"), "yyyymm", "row_count", "min_date",
                        "max_date"))
    return prof(sales, "fact_sales").unionByName(prof(inventory, "fact_inventory"))


PROFILED_TABLES = ("broker_messages",) + STAR_TABLES
CRITICAL_TABLES = ("broker_messages", "fact_sales", "fact_inventory")


def _readable_size(c):
    b = F.col(c).cast("double")
    k = 1024.0
    return (F.when(b < k, F.format_string("%.2f B", b))
            .when(b < k * k, F.format_string("%.2f KiB", b / k))
            .when(b < k ** 3, F.format_string("%.2f MiB", b / (k * k)))
            .otherwise(F.format_string("%.2f GiB", b / (k ** 3))))


def table_profile(spark: SparkSession, root: str, tables=PROFILED_TABLES,
                  critical=CRITICAL_TABLES) -> DataFrame:
    """Rows, stored size, last change and HAS_DATA / EMPTY status per table.

    Sizes and times come from the hidden ``_metadata`` column of each file scan,
    counted per file, so no data column is read.
    """
    parts = []
    for name in tables:
        df = spark.read.parquet(table_path(root, name))
        per_file = df.select("_metadata.file_path", "_metadata.file_size",
                             "_metadata.file_modification_time") \
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"),
                                      F.first("file_size").alias("size"),
                                      F.first("file_modification_time").alias("mtime"))
        parts.append(per_file.agg(F.lit(name).alias("table_name"),
                                  F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint")
                                  .alias("row_count"),
                                  F.coalesce(F.sum("size"), F.lit(0)).cast("bigint")
                                  .alias("size_bytes"),
                                  F.max("mtime").alias("last_modified")))
    df = reduce(DataFrame.unionByName, parts)
    status = F.when(F.col("row_count") > 0, "HAS_DATA").otherwise("EMPTY")
    is_crit = F.col("table_name").isin(*critical)
    return df.select("table_name", "row_count", status.alias("status"),
                     is_crit.alias("is_critical"), (is_crit & (status == "EMPTY"))
                     .alias("critical_empty"), "size_bytes",
                     _readable_size("size_bytes").alias("size_readable"), "last_modified")


JOB_COLS = ("job_name", "start_time", "end_time", "status", "records_processed",
            "processing_duration_seconds", "error_message", "checkpoint_location",
            "last_updated")


def job_run_log(runs: DataFrame) -> DataFrame:
    """One current row per job: the newest status row, a final status winning
    over RUNNING, with the earliest start time."""
    # Final statuses outrank RUNNING when two status rows share a time.
    final = F.when(F.col("status") == "RUNNING", 0).otherwise(1)
    row = F.struct(*[F.col(c) for c in JOB_COLS])
    order = F.struct(F.col("last_updated"), final.alias("final"))
    agg = runs.groupBy("job_id").agg(
        F.max_by(row, order).alias("r"),
        F.min("start_time").alias("first_start"),
        F.max(final).alias("ever_final"))
    # A job that reached a final status never reports RUNNING again.
    fin_row = F.struct(*[F.col(c) for c in JOB_COLS])
    finals = (runs.where(F.col("status") != "RUNNING").groupBy("job_id")
              .agg(F.max_by(fin_row, F.col("last_updated")).alias("f")))
    df = agg.join(finals, "job_id", "left")
    pick = F.when((F.col("r.status") == "RUNNING") & F.col("f").isNotNull(), F.col("f")) \
        .otherwise(F.col("r"))
    df = df.withColumn("p", pick)
    return df.select("job_id", F.col("p.job_name").alias("job_name"),
                     F.col("first_start").alias("start_time"),
                     F.col("p.end_time").alias("end_time"), F.col("p.status").alias("status"),
                     F.col("p.records_processed").alias("records_processed"),
                     F.col("p.processing_duration_seconds").alias("processing_duration_seconds"),
                     F.col("p.error_message").alias("error_message"),
                     F.col("p.checkpoint_location").alias("checkpoint_location"),
                     F.col("r.last_updated").alias("last_updated"))


def late_arrival_report(messages: DataFrame, late_after: float = 60) -> DataFrame:
    """Per topic and broker hour: late and early arrivals relative to payload time."""
    from stockpulse.functions import jsonfields as J
    from stockpulse.operators.parsing import dedupe_messages

    text = J.payload_text(F.col("value"))
    v = J.parse_payload(text)
    obj = J.is_json_object(text, v)
    # The payload time is the first of these keys present in the object, NULL if that
    # one is unreadable.
    first = (F.when(J.has_key(v, "timestamp"), J.timestamp(v, "timestamp"))
             .when(J.has_key(v, "sale_timestamp"), J.timestamp(v, "sale_timestamp"))
             .otherwise(J.timestamp(v, "update_timestamp")))
    payload_time = F.when(obj, first)
    df = messages.select("topic", "partition", "offset", F.col("timestamp").alias("broker"),
                         payload_time.alias("payload_time"))
    df = dedupe_messages(df)
    lateness = _seconds_between(F.col("payload_time"), F.col("broker"))
    return (df.groupBy("topic", F.date_trunc("hour", "broker").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(lateness > late_after).alias("late_messages"),
                 F.count_if(lateness < 0).alias("early_messages"),
                 F.max(lateness).alias("max_lateness_seconds"),
                 F.count_if(F.col("payload_time").isNull()).alias("unparsed_time")))
