"""Sinks: stored tables, keyed revision logs, failover writes and JSON reports.

All writes go under the shared folder named by ``spark.checkpoint.dir`` (see
``stockpulse.session``), or under a path the caller gives.
"""

from __future__ import annotations

import json
from typing import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import run_dir


def write_table(df: DataFrame, name: str, path: str | None = None,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Reading the written table back cuts the lineage, so later stages restart
    from stored files instead of recomputing the plan when an executor is lost.
    """
    target = path or f"{run_dir(df.sparkSession, name)}/data"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def append_revisions(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append one micro-batch of revised rows, tagged with its batch id.

    Each batch goes to its own ``batch_id=<n>`` folder and that folder is
    overwritten on replay, so re-running a batch after a failure never
    duplicates rows (idempotent per batch id).
    """
    (batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))


def append_run(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Append ``df`` to a shared table as one run and return that run's rows.

    Rows are tagged with a new ``run_id`` and the table is partitioned by it,
    so the rows of this run are read back by partition pruning while earlier
    runs stay in the table. The default table lives under the shared folder.
    """
    import uuid

    from stockpulse.session import shared_dir
    spark = df.sparkSession
    target = path or f"{shared_dir(spark)}/tables/{table}"
    run_id = uuid.uuid4().hex
    (df.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id")
     .parquet(target))
    return spark.read.parquet(target).where(F.col("run_id") == run_id).drop("run_id")


def _folder_ids(spark, path: str, prefix: str) -> list[int]:
    """Numbers of the ``<prefix>=<n>`` folders directly under ``path``."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    return [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(jvm_path)
            if s.getPath().getName().startswith(f"{prefix}=")]


def latest_revisions(spark, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The newest revision of every key in a revision log (keyed upsert view).

    A revised window replaces its earlier row: the row of the greatest batch id
    per key wins. Keys may be NULL (a NULL id is a group of its own). When a
    compacted snapshot exists (see ``compact_revisions``), only the snapshot and
    the batch folders after it are read: the batch-id filter prunes the older
    folders, so the read stays bounded however long the stream has run.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path).drop("_batch_id")
    snapshots = _folder_ids(spark, f"{path}_compacted", "upto")
    if snapshots:
        upto = max(snapshots)
        snap = spark.read.parquet(f"{path}_compacted/upto={upto}")
        df = df.where(F.col("batch_id") > upto).unionByName(
            snap.withColumn("batch_id", F.lit(upto).cast(df.schema["batch_id"].dataType)))
    cols = [c for c in df.columns if c not in ("_batch_id", "batch_id")]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return newest.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def compact_revisions(spark, path: str, keys: Sequence[str]) -> int:
    """Write the current newest revision per key as a snapshot covering every
    batch folder so far; later reads start from it. Returns the batch id the
    snapshot covers (-1 when the log is empty)."""
    ids = _folder_ids(spark, path, "batch_id")
    if not ids:
        return -1
    upto = max(ids)
    log = spark.read.parquet(path).where(F.col("batch_id") <= upto).drop("_batch_id")
    cols = [c for c in log.columns if c != "batch_id"]
    snapshots = _folder_ids(spark, f"{path}_compacted", "upto")
    base = None
    if snapshots:
        last = max(snapshots)
        base = spark.read.parquet(f"{path}_compacted/upto={last}").withColumn(
            "batch_id", F.lit(last).cast(log.schema["batch_id"].dataType))
        log = log.where(F.col("batch_id") > last)
    if base is not None:
        log = log.select(*cols, "batch_id").unionByName(base.select(*cols, "batch_id"))
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    (newest.select(*[F.col(f"r.{c}").alias(c) for c in cols])
     .write.mode("overwrite").parquet(f"{path}_compacted/upto={upto}"))
    return upto


def stamp_batch(df: DataFrame, prefix: str, batch_id: int | None) -> DataFrame:
    """Add ``processing_timestamp`` and ``spark_job_id = <prefix>_<batch id>``."""
    label = "live" if batch_id is None else str(batch_id)
    return df.withColumns({"processing_timestamp": F.current_timestamp(),
                           "spark_job_id": F.lit(f"{prefix}_{label}")})


class FailoverWriter:
    """Writes each micro-batch to its table, trying the next target on error.

    ``targets`` are callables ``(df, table) -> None`` (for example a JDBC
    append to a primary and a standby warehouse, or a Parquet folder). Empty
    batches are skipped. When every target fails the last error is raised, so
    the stream does not advance its checkpoint past lost rows.
    """

    def __init__(self, targets: Sequence[Callable[[DataFrame, str], None]], prefix: str):
        if not targets:
            raise ValueError("at least one target is needed")
        self.targets = list(targets)
        self.prefix = prefix
        self.attempts: list[tuple[int, str, int, str]] = []

    def write(self, df: DataFrame, table: str, batch_id: int) -> int:
        if df.isEmpty():
            return -1
        stamped = stamp_batch(df, self.prefix, batch_id)
        error = None
        for i, target in enumerate(self.targets):
            try:
                target(stamped, table)
                self.attempts.append((batch_id, table, i, "ok"))
                return i
            except Exception as exc:  # a target is down: try the next one
                self.attempts.append((batch_id, table, i, type(exc).__name__))
                error = exc
        raise error

    def batch_writer(self, table: str):
        """A ``foreachBatch`` callback writing to ``table``."""
        def _write(df: DataFrame, batch_id: int) -> None:
            self.write(df, table, batch_id)
        return _write


def parquet_target(root: str) -> Callable[[DataFrame, str], None]:
    """A failover target appending to ``<root>/<table>`` as Parquet."""
    def _append(df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(f"{root}/{table}")
    return _append


def jdbc_target(url: str, properties: dict | None = None) -> Callable[[DataFrame, str], None]:
    """A failover target appending over JDBC."""
    def _append(df: DataFrame, table: str) -> None:
        df.write.jdbc(url, table, mode="append", properties=properties or {})
    return _append


REPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_report(report: DataFrame, path: str) -> None:
    """Save a small report (one or a few rows) as JSON lines in one file, with
    times to the microsecond."""
    (report.coalesce(1).write.mode("overwrite")
     .option("timestampFormat", REPORT_TIME_FORMAT).json(path))


def read_json_report(spark, path: str, schema) -> DataFrame:
    """Read a report written by ``write_json_report``."""
    return spark.read.schema(schema).option("timestampFormat", REPORT_TIME_FORMAT).json(path)


def report_dict(row) -> str:
    return json.dumps(row.asDict(recursive=True), default=str)
