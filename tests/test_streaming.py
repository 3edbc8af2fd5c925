"""Streaming jobs equal their batch forms, and restarts resume from checkpoints."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import alerts as A
from stockpulse.operators import parsing as P
from stockpulse.operators import windows as W
from stockpulse.sources.sinks import latest_revisions
from stockpulse.sources.warehouse import Warehouse
from stockpulse.streaming import jobs as S

KEYS = ["window_start", "store_id", "product_id"]


@pytest.fixture(scope="module")
def split_source(spark, sf_tiny, tmp_path_factory):
    """The sf0.001 messages whose payload time is close to their broker time,
    written as two files split at the middle broker time (so the second file
    arrives strictly later, as a live topic would)."""
    msgs = Warehouse(spark, sf_tiny).messages
    sales = P.snapshot_sales(msgs).select("topic", "partition", "offset",
                                          F.col("sale_timestamp").alias("t"))
    levels = P.stock_snapshots(msgs).select("topic", "partition", "offset",
                                            F.col("update_timestamp").alias("t"))
    prod = P.normalize_sales(msgs).select("topic", "partition", "offset",
                                          F.col("sale_timestamp").alias("t"))
    timed = sales.unionByName(levels).unionByName(prod).distinct()
    ok = (msgs.join(timed, ["topic", "partition", "offset"])
          .where(F.abs(F.unix_seconds("timestamp") - F.unix_seconds("t")) < 30).drop("t")
          .dropDuplicates(["topic", "partition", "offset"]))
    mid = ok.agg(F.percentile_approx(F.unix_seconds("timestamp"), 0.5)).first()[0]
    folder = str(tmp_path_factory.mktemp("source"))
    first = ok.where(F.unix_seconds("timestamp") < mid)
    second = ok.where(F.unix_seconds("timestamp") >= mid)
    first.coalesce(1).write.parquet(os.path.join(folder, "part1"))
    second.coalesce(1).write.parquet(os.path.join(folder, "part2"))
    return folder, first, second, ok


def _stage(spark, src_dir, dest, names):
    """Copy chosen part files into the folder the stream watches."""
    os.makedirs(dest, exist_ok=True)
    for n in names:
        df = spark.read.parquet(os.path.join(src_dir, n))
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(dest, f"tmp_{n}"))
        for f in os.listdir(os.path.join(dest, f"tmp_{n}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(dest, f"tmp_{n}", f),
                          os.path.join(dest, f"broker_messages_{n}.parquet"))


def _rows(df, cols):
    rows = [tuple(r[c] for c in cols) for r in df.select(cols).collect()]
    return sorted(rows, key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_sales_stream_restart_equals_batch(spark, split_source, tmp_path):
    src, first, second, whole = split_source
    watch = str(tmp_path / "watch")
    run_root = str(tmp_path / "run")
    _stage(spark, src, watch, ["part1"])
    S.sales_stream_job(spark, watch, run_root)
    # Restart on the same folder with nothing new: results unchanged.
    again = S.sales_stream_job(spark, watch, run_root)
    once = _rows(again, KEYS + ["transaction_count"])
    assert once == _rows(W.sales_window_metrics(P.snapshot_sales(first)),
                         KEYS + ["transaction_count"])
    # New data arrives: only it is read, windows are revised, nothing counts twice.
    _stage(spark, src, watch, ["part2"])
    result = S.sales_stream_job(spark, watch, run_root)
    cols = KEYS + ["total_quantity", "transaction_count"]
    assert _rows(result, cols) == _rows(W.sales_window_metrics(P.snapshot_sales(whole)), cols)
    # Anomaly scores carried per-key state across the two micro-batches.
    scores = spark.read.parquet(os.path.join(run_root, "tables", "anomaly_scores"))
    batch = A.sales_anomaly_scores(P.snapshot_sales(whole))
    got = {(r["partition"], r["offset"]): round(r["moving_avg"], 6)
           if r["moving_avg"] is not None else None for r in scores.collect()}
    exp = {(r["partition"], r["offset"]): round(r["moving_avg"], 6)
           if r["moving_avg"] is not None else None for r in batch.collect()}
    assert got == exp and len(got) > 0
    # Audit rows: one per parsed sale, each with its batch id.
    audit = spark.read.parquet(os.path.join(run_root, "tables", "audit_log"))
    assert audit.count() == P.snapshot_sales(whole).count()
    assert audit.select("processing_batch").distinct().count() == 2


def test_unified_stream_equals_batch(spark, split_source, tmp_path):
    src, _, _, whole = split_source
    watch = str(tmp_path / "watch")
    run_root = str(tmp_path / "run")
    _stage(spark, src, watch, ["part1", "part2"])
    result = S.unified_stream_job(spark, watch, run_root)
    cols = KEYS + ["total_quantity", "total_revenue", "transaction_count"]
    exp = W.sales_window_metrics(P.normalize_sales(whole))
    assert _rows(result, cols) == _rows(exp, cols)
    moves = latest_revisions(spark, os.path.join(run_root, "tables", "movement_window_metrics"),
                             KEYS)
    mcols = KEYS + ["latest_stock", "update_count"]
    assert _rows(moves, mcols) == _rows(W.movement_window_metrics(P.normalize_movements(whole)),
                                        mcols)
    alerts = spark.read.parquet(os.path.join(run_root, "tables", "alerts"))
    assert alerts.count() == A.unified_alerts(P.normalize_sales(whole),
                                              P.normalize_movements(whole)).count()
    status = spark.read.parquet(os.path.join(run_root, "tables", "job_runs"))
    states = {r.job_id: r.states for r in status.groupBy("job_id").agg(F.sort_array(F.collect_list("status")).alias("states")).collect()}
    assert states and all(s == ["COMPLETED", "RUNNING"] for s in states.values())


def test_ledger_stream_keeps_levels_across_batches(spark, split_source, tmp_path):
    src, _, _, whole = split_source
    watch = str(tmp_path / "watch")
    run_root = str(tmp_path / "run")
    _stage(spark, src, watch, ["part1"])
    S.stock_ledger_stream(spark, watch, run_root)
    _stage(spark, src, watch, ["part2"])
    result = S.stock_ledger_stream(spark, watch, run_root)
    batch = A.stock_ledger(P.movement_events(whole), P.normalize_sales(whole))
    cols = ["event_id", "event_time", "change", "level"]
    late = spark.read.parquet(os.path.join(run_root, "tables", "late_rows")).count()
    got, exp = _rows(result, cols), _rows(batch, cols)
    assert late == 0 and got == exp and len(got) > 0


def test_inventory_stream_alerts_equal_batch(spark, split_source, tmp_path):
    src, _, _, whole = split_source
    watch = str(tmp_path / "watch")
    run_root = str(tmp_path / "run")
    _stage(spark, src, watch, ["part1"])
    S.inventory_stream_job(spark, watch, run_root)
    _stage(spark, src, watch, ["part2"])
    result = S.inventory_stream_job(spark, watch, run_root)
    cols = KEYS + ["latest_stock", "update_count", "stock_status"]
    assert _rows(result, cols) == _rows(W.stock_window_metrics(P.stock_snapshots(whole)), cols)
    alerts = spark.read.parquet(os.path.join(run_root, "tables", "stock_alerts"))
    batch = A.stock_level_alerts(P.stock_snapshots(whole))
    acols = ["partition", "offset", "alert_type", "prev_stock"]
    assert _rows(alerts, acols) == _rows(batch, acols)
