"""Batch jobs: written layouts, archives, reports, failover and catalog loading."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from stockpulse.operators import quality as Q
from stockpulse.plans import jobs
from stockpulse.sources.catalog import read_store_catalog
from stockpulse.sources.sinks import FailoverWriter, parquet_target
from stockpulse.sources.warehouse import Warehouse


def test_monthly_layout_reads_back_the_input(spark, sf_tiny, scratch):
    summary = jobs.monthly_layout_write(spark, sf_tiny, out=scratch)
    stored = Warehouse(spark, sf_tiny).sales_stored
    back = spark.read.parquet(scratch).drop("yyyymm")
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    assert summary.agg(F.sum("row_count")).first()[0] == stored.count()
    months = {r["yyyymm"] for r in summary.collect()}
    folders = {int(d.split("=")[1]) for d in os.listdir(scratch) if d.startswith("yyyymm=")}
    assert months == folders


def test_retention_archives_then_rewrites(spark, sf_tiny, scratch):
    out = jobs.raw_sales_retention(spark, sf_tiny, days=3, out=scratch)
    total = out.count()
    expired = out.where("expired").count()
    assert 0 < expired < total
    archive = spark.read.parquet(os.path.join(scratch, "archive"))
    live = spark.read.parquet(os.path.join(scratch, "live"))
    assert archive.count() == expired and live.count() == total - expired
    assert archive.join(live, ["topic", "partition", "offset"]).count() == 0
    # Rerun: same archive and live table.
    jobs.raw_sales_retention(spark, sf_tiny, days=3, out=scratch)
    assert spark.read.parquet(os.path.join(scratch, "archive")).count() == expired


def test_daily_batch_job_writes_a_dated_result_set(spark, sf_tiny, scratch):
    report = jobs.daily_batch_kpi_job(spark, sf_tiny, out=scratch, run_ts="20260401_000000")
    row = report.first()
    assert row["total_transactions"] > 0 and row["top_products_count"] >= 10
    folder = os.path.join(scratch, "20260401_000000")
    for name in ("daily_sales_kpis", "inventory_kpis", "product_ranking", "store_ranking",
                 "daily_report"):
        assert os.path.isdir(os.path.join(folder, name))
    # A rerun rewrites the folder with the same numbers.
    again = jobs.daily_batch_kpi_job(spark, sf_tiny, out=scratch, run_ts="20260401_000000")
    assert again.first() == row


def test_quality_job_checks_in_order(spark, sf_small, scratch):
    rows = jobs.data_quality_job(spark, sf_small, out=scratch).collect()
    assert [r["check_name"] for r in rows] == ["freshness", "completeness", "consistency"]
    assert os.path.isdir(os.path.join(scratch, "quality_report"))


def test_freshness_passes_and_fails(spark):
    # Made-up raw sales for the test.
    rows = [("s1", "STORE1", "SKU1", "C1", 1, 5.0, 5.0, dt.datetime(2026, 3, 31, 23, 58))]
    schema = ("sale_id string, store_id string, product_id string, customer_id string, "
              "quantity int, unit_price double, total_amount double, sale_timestamp timestamp")
    sales = spark.createDataFrame(rows, schema)
    ok = Q.check_freshness(sales, "2026-04-01 00:00:00").first()
    assert ok["passed"] and abs(ok["data_lag_seconds"] - 120) < 1e-6
    late = Q.check_freshness(sales, "2026-04-01 00:10:00").first()
    assert not late["passed"]
    empty = Q.check_freshness(sales, "2026-04-02 00:00:00").first()
    assert empty["recent_sales"] == 0 and not empty["passed"] and empty["latest_timestamp"] is None
    bad = spark.createDataFrame(rows + [("s2", "STORE1", "SKU1", None, 0, -1.0, None,
                                         dt.datetime(2026, 3, 31, 23, 59))], schema)
    cons = Q.check_consistency(bad, "2026-04-01 00:00:00").first()
    assert (cons["invalid_quantity"], cons["invalid_price"], cons["invalid_total"],
            cons["invalid_rows"], cons["passed"]) == (1, 1, 0, 1, False)


def test_json_catalog_missing_file_is_empty(spark, scratch):
    df = read_store_catalog(spark, os.path.join(scratch, "absent.json"))
    assert df.count() == 0 and "store_key" in df.columns


def test_json_catalog_reads_array(spark, scratch):
    path = os.path.join(scratch, "stores.json")
    # A made-up two-store catalog; the second element lacks fields.
    with open(path, "w") as fh:
        json.dump([{"store_key": "k1", "store_id": "STORE1", "store_name": "North Point ",
                    "city": None, "region": "North", "country": "US", "square_footage": 1200,
                    "store_type": "Outlet", "created_date": "2025-01-02T03:04:05.000006"},
                   {"store_key": "k2", "store_id": "STORE2"}], fh)
    rows = {r["store_key"]: r for r in read_store_catalog(spark, path).collect()}
    assert rows["k1"]["store_name"] == "North Point "
    assert rows["k1"]["created_date"] == dt.datetime(2025, 1, 2, 3, 4, 5, 6)
    assert rows["k2"]["region"] is None


def test_failover_writer_uses_standby(spark, scratch):
    calls = []

    def broken(df, table):
        calls.append("primary")
        raise OSError("primary warehouse unreachable")

    writer = FailoverWriter([broken, parquet_target(os.path.join(scratch, "standby"))], "test")
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    assert writer.write(df, "alerts", 3) == 1
    stored = spark.read.parquet(os.path.join(scratch, "standby", "alerts")).first()
    assert stored["spark_job_id"] == "test_3" and calls == ["primary"]
    assert writer.write(df.limit(0), "alerts", 4) == -1


def test_revision_log_compaction_keeps_newest(spark, scratch):
    from stockpulse.sources.sinks import append_revisions, compact_revisions, latest_revisions
    log = os.path.join(scratch, "log")
    schema = "window_start string, store_id string, product_id string, n int"
    batches = [[("w1", "S1", "P1", 1), ("w1", None, "P1", 1)],
               [("w1", "S1", "P1", 2), ("w2", "S1", "P1", 5)],
               [("w2", "S1", "P1", 6)],
               [("w1", None, "P1", 9), ("w3", "S2", None, 1)]]
    keys = ["window_start", "store_id", "product_id"]
    for i, rows in enumerate(batches[:3]):
        append_revisions(spark.createDataFrame(rows, schema), i, log)
    assert compact_revisions(spark, log, keys) == 2
    append_revisions(spark.createDataFrame(batches[3], schema), 3, log)
    got = sorted((r["window_start"], r["store_id"] or "", r["product_id"] or "", r["n"])
                 for r in latest_revisions(spark, log, keys).collect())
    assert got == [("w1", "", "P1", 9), ("w1", "S1", "P1", 2), ("w2", "S1", "P1", 6),
                   ("w3", "S2", "", 1)]
    assert compact_revisions(spark, log, keys) == 3
    again = sorted((r["window_start"], r["store_id"] or "", r["product_id"] or "", r["n"])
                   for r in latest_revisions(spark, log, keys).collect())
    assert again == got


def test_event_publish_round_trip(spark, sf_tiny, scratch):
    out = jobs.event_publish(spark, sf_tiny, out=scratch)
    rows = out.collect()
    assert rows
    for r in rows[:50]:
        value = json.loads(r["value"])
        assert value["event_version"] == "1.0"
        if r["topic"] == "sales-transactions":
            assert value["event_type"] == "sales_transaction"
            assert r["message_key"] == value["transaction_id"]
        else:
            assert r["message_key"] == f"{value['store_id']}_{value['product_id']}"
