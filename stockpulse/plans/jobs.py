"""Whole jobs: each runs over the tables under ``root``, writes its outputs in
a new run folder under the shared folder, and returns its main result."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.common import DEFAULT_AS_OF, as_timestamp
from stockpulse.operators import alerts as A
from stockpulse.operators import events as E
from stockpulse.operators import kpis as K
from stockpulse.operators import parsing as P
from stockpulse.operators import quality as Q
from stockpulse.operators import windows as W
from stockpulse.operators.fact_load import load_sales_fact
from stockpulse.session import run_dir
from stockpulse.sources.batch_store import BatchStore
from stockpulse.sources.sinks import read_json_report, stamp_batch, write_json_report, write_table
from stockpulse.sources.warehouse import Warehouse
from stockpulse.streaming import jobs as S
from stockpulse.streaming import stores
from stockpulse.streaming.pipeline import PipelineRun, envelope_stream, write_broker_hours


def unified_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Both main topics as one stream: producer-form sales and movements into window metrics, one
    alert feed, a tagged audit log and dead letters."""
    return S.unified_stream_job(spark, root, run_dir(spark, "unified_stream_job"))


def sales_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot-form sales into window metrics, anomaly scores and spike alerts (last ten amounts
    per key kept across micro-batches) and an audit log."""
    return S.sales_stream_job(spark, root, run_dir(spark, "sales_stream_job"))


def inventory_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stock level snapshots into window metrics, stock alerts (previous level per key kept across
    micro-batches), turnover windows and an audit log."""
    return S.inventory_stream_job(spark, root, run_dir(spark, "inventory_stream_job"))


def stream_watermark_drops(spark: SparkSession, root: str) -> DataFrame:
    """Messages that came late, and those left out of windows, per windowed output and hour of a
    replay of all stored messages."""
    base = run_dir(spark, "stream_watermark_drops")
    write_broker_hours(Warehouse(spark, root).table("broker_messages"), f"{base}/hours")
    return S.watermark_drops_stream(spark, f"{base}/hours", f"{base}/run")


def warehouse_topic_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Compact-form sales and stock messages appended to warehouse fact tables; unparseable
    messages go to a dead-letter table."""
    return S.warehouse_topic_ingest(spark, root, run_dir(spark, "warehouse_topic_ingest"))


def daily_batch_kpi_job(spark: SparkSession, root: str, out: str | None = None,
                        run_ts: str | None = None) -> DataFrame:
    """Daily batch over the whole star: KPI tables written under one run-time
    folder (rewritten on rerun) and a one-row JSON report, which is returned.

    The de-duplicated sales are written once and read back, so the four KPI
    tables and the report scan a stored table instead of recomputing it.
    """
    import datetime as _dt
    w = Warehouse(spark, root)
    base = out or run_dir(spark, "batch_results")
    stamp = run_ts or _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    folder = f"{base}/{stamp}"
    sales = write_table(w.sales.select("sale_id", "product_key", "store_key", "quantity",
                                       "revenue", "unit_price", "transaction_time",
                                       "customer_id"), "clean_sales", f"{folder}/_clean_sales")
    daily = write_table(K.daily_sales_kpis(sales, w.products, w.stores), "daily_sales_kpis",
                        f"{folder}/daily_sales_kpis")
    inv = write_table(K.inventory_kpis(K.latest_inventory(w.inventory_stored), w.products),
                      "inventory_kpis", f"{folder}/inventory_kpis")
    prod = write_table(K.product_ranking(sales, w.products), "product_ranking",
                       f"{folder}/product_ranking")
    store = write_table(K.store_ranking(sales, w.stores), "store_ranking",
                        f"{folder}/store_ranking")
    report = K.daily_report(sales, daily, inv, prod, store)
    write_json_report(report, f"{folder}/daily_report")
    return read_json_report(spark, f"{folder}/daily_report", report.schema)


def raw_sales_retention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30,
                        out: str | None = None) -> DataFrame:
    """Expire raw sales older than ``days`` before the day of ``as_of``.

    Expired rows are added to the archive first, whole and each once; only then is the
    live table rewritten with the rows that the archive does not hold, so a failure
    between the two steps loses nothing. Later runs in the same folder add to the archive.
    """
    sales = P.normalize_sales(Warehouse(spark, root).messages)
    cutoff = F.date_trunc("day", as_timestamp(as_of)) - F.expr(f"INTERVAL {days} DAYS")
    marked = sales.withColumnRenamed("sale_id", "transaction_id").withColumn(
        "expired", F.coalesce(F.col("sale_timestamp") < cutoff, F.lit(False)))
    base = out or run_dir(spark, "raw_sales_retention")
    stored = write_table(marked, "retention", f"{base}/_marked")
    archive, expired = f"{base}/archive", stored.where("expired")
    # Appending nothing creates the archive on the first run.
    expired.limit(0).write.mode("append").parquet(archive)
    archived = spark.read.parquet(archive).select(*P.MESSAGE_ID)
    expired.join(archived, P.MESSAGE_ID, "left_anti").select(stored.columns) \
        .write.mode("append").parquet(archive)
    archived = spark.read.parquet(archive).select(*P.MESSAGE_ID)
    stored.join(archived, P.MESSAGE_ID, "left_anti").select(stored.columns) \
        .write.mode("overwrite").parquet(f"{base}/live")
    return stored.select(*P.MESSAGE_ID, "transaction_id", "sale_timestamp", "expired")


def data_quality_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, max_lag: float = 300,
                     out: str | None = None) -> DataFrame:
    """Freshness, completeness and consistency checks over the last hour of raw
    sales, with a profile, saved as a JSON report; returns one row per check."""
    w = Warehouse(spark, root)
    since = as_timestamp(as_of) - F.expr("INTERVAL 1 HOUR")
    sales = write_table(P.normalize_sales(w.messages, since), "raw_sales")
    fresh = Q.check_freshness(sales, as_of, max_lag)
    comp = Q.check_completeness(sales, w.stores, as_of)
    cons = Q.check_consistency(sales, as_of)
    rows = (fresh.select(F.lit("freshness").alias("check_name"),
                         F.floor("data_lag_seconds").cast("bigint").alias("measured"),
                         F.coalesce(F.floor("data_lag_seconds") <= max_lag, F.lit(False)).alias("passed"),
                         F.lit(1).alias("ord"))
            .unionByName(comp.agg(F.count_if("missing").alias("measured"))
                         .select(F.lit("completeness").alias("check_name"), "measured",
                                 (F.col("measured") == 0).alias("passed"), F.lit(2).alias("ord")))
            .unionByName(cons.select(F.lit("consistency").alias("check_name"),
                                     F.col("invalid_rows").alias("measured"), "passed",
                                     F.lit(3).alias("ord"))))
    base = out or run_dir(spark, "data_quality")
    result = write_table(rows, "checks", f"{base}/checks")
    write_json_report(Q.quality_report(sales, as_of), f"{base}/quality_report")
    write_json_report(result.agg(F.min(F.col("passed").cast("int")).cast("boolean")
                                 .alias("run_passed")), f"{base}/run_status")
    return result.orderBy("ord").drop("ord")


def stock_ledger_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running never-negative stock level per store and product, kept by a
    stream with per-key level state across micro-batches."""
    return S.stock_ledger_stream(spark, root, run_dir(spark, "stock_ledger_stream"))


def raw_event_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed raw sales and stock events in two tables by event date, each message stored once."""
    return stores.raw_event_store(spark, root, out or run_dir(spark, "raw_event_store"))


def sale_context_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each sale with the stock level and announced price in force when it happened, corrected
    when a message arrives late."""
    return stores.sale_context_stream(spark, root, out or run_dir(spark, "sale_context_stream"))


def event_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Re-publish valid events: written as key/value byte messages to a folder
    (a broker sink takes the same two columns) and returned as text."""
    return _publish(E.publish_events(Warehouse(spark, root).messages), out or run_dir(spark, "event_publish"))


def restock_alert_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish an alert for every store and product that is low on stock, keyed by store, in the
    same form as ``event_publish``."""
    movements = P.normalize_movements(Warehouse(spark, root).messages)
    return _publish(A.restock_messages(movements), out or run_dir(spark, "restock_alert_publish"))


def _publish(msgs: DataFrame, base: str) -> DataFrame:
    """Write messages as bytes by topic and read them back as text."""
    others = [c for c in msgs.columns if c not in ("topic", "message_key", "value")]
    encoded = msgs.select("topic", F.encode("message_key", "UTF-8").alias("key"),
                          F.encode("value", "UTF-8").alias("value"), *others)
    encoded.write.mode("overwrite").partitionBy("topic").parquet(base)
    back = msgs.sparkSession.read.parquet(base)
    return back.select("topic", F.decode("key", "UTF-8").alias("message_key"), *others,
                       F.decode("value", "UTF-8").alias("value"))


def monthly_layout_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the sales fact by month of transaction time, sorted by time, store
    and product inside each month; returns rows and time range per month.

    Rows are range-partitioned on (month, time, store, product) so each task
    writes sorted runs of few months, and min/max statistics of the written
    files let time filters skip files.
    """
    sales = Warehouse(spark, root).sales_stored
    month = F.date_format("transaction_time", "yyyyMM").cast("int")
    df = sales.withColumn("yyyymm", month)
    base = out or run_dir(spark, "monthly_layout")
    (df.repartitionByRange("yyyymm", "transaction_time", "store_key", "product_key")
     .sortWithinPartitions("yyyymm", "transaction_time", "store_key", "product_key")
     .write.mode("overwrite").partitionBy("yyyymm").parquet(base))
    back = spark.read.parquet(base)
    return back.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("row_count"),
                                      F.min("transaction_time").alias("min_time"),
                                      F.max("transaction_time").alias("max_time"))


def sink_failover_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream alerts, sales window metrics and raw events into tables that move to a standby
    folder when the main one cannot be written.

    Each message counts once, and every micro-batch is stamped with its id and stored once,
    also when it is repeated. Here the main folder lies below a regular file, so the standby
    receives all rows. Returns the stored rows of each table per batch.
    """
    base = out or run_dir(spark, "sink_failover")
    main = f"{base}/main"
    if "://" not in base and not os.path.exists(main):
        with open(main, "w") as fh:
            fh.write("a regular file, so no folder can be made below it\n")
    run = PipelineRun(spark, base, "sink_failover_write")
    routed = P.route_main_topics(envelope_stream(spark, root))
    run.append_messages(routed, "routed")
    rows = run.read_stream("routed", routed.schema)

    def keep(name: str, tables):
        store = BatchStore(spark, f"{base}/log/{name}", [f"{main}/tables", f"{base}/standby"])

        def write(batch: DataFrame, batch_id: int) -> None:
            made = {table: stamp_batch(df, name, batch_id) for table, df in tables(batch).items()}
            store.write(made, batch_id)
        return write

    with run.together():
        run.run("events", rows.writeStream.foreachBatch(keep("events", lambda b: {
            "alerts": A.unified_alerts(P.sales_of(b), P.movements_of(b)), "raw_sales": P.sales_of(b),
            "raw_movements": P.movements_of(b)})))
        run.run("metrics", W.sales_window_metrics(P.sales_of(rows)).writeStream.outputMode("update").foreachBatch(
            keep("metrics", lambda b: {"sales_window_metrics": b})))
    stored = [BatchStore(spark, f"{base}/log/{name}", [f"{main}/tables", f"{base}/standby"])
              .read(table, "spark_job_id string").withColumn("table_name", F.lit(table))
              for name, table in (("events", "alerts"), ("events", "raw_sales"), ("events", "raw_movements"),
                                  ("metrics", "sales_window_metrics"))]
    return reduce(DataFrame.unionByName, stored).groupBy("table_name", "batch_id", "spark_job_id").agg(
        F.count(F.lit(1)).alias("stored_rows"))


def sales_fact_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load sale messages into a sales fact by date; returns the fact. Later runs in the same
    folder add only what it lacks."""
    w = Warehouse(spark, root)
    return load_sales_fact(P.sale_messages(w.messages), w.stores, w.products, out or run_dir(spark, "sales_fact"))


def json_catalog_load(spark: SparkSession, path: str) -> DataFrame:
    """Load a store catalog from a JSON-array file with a declared schema."""
    from stockpulse.sources.catalog import read_store_catalog
    return read_store_catalog(spark, path)

