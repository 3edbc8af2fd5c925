"""Spark session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (all payload times are UTC),
# adaptive execution for runtime re-planning, skew-join splitting and
# partition coalescing. Streaming status rows add up the progress of every
# micro-batch of a run, so a query keeps the progress of up to 1,000 batches
# (Spark keeps 100 by default). Streaming state (de-duplication keys for hours
# of messages, window aggregates per store and product) lives in RocksDB rather
# than on the executor heap, and each micro-batch checkpoints only its changes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.numRecentProgressUpdates": "1000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "stockpulse",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def sizing_conf(input_bytes: int, task_slots: int, shuffle_fraction: float = 0.3,
                partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition sizes for a cluster reading ``input_bytes`` of Parquet.

    Scan splits are ``partition_bytes`` each. The initial shuffle partition
    count is sized so the shuffled share of the input (``shuffle_fraction``,
    what remains after column pruning and map-side partial aggregation) comes to
    about ``partition_bytes`` per partition, and never below two waves of task
    slots; adaptive execution then coalesces small partitions toward the same
    size and splits skewed join partitions. At 100 TB this gives scan tasks of
    256 MiB and about 112,000 initial shuffle partitions.
    """
    shuffle_bytes = int(input_bytes * shuffle_fraction)
    partitions = max(2 * task_slots, -(-shuffle_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the settings that can change on a running session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # An object that repeats a key is still an object; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir``, which a cluster sets to a
    location every executor can reach. When it is unset and Spark runs in local
    mode, a fresh folder is created and recorded in the session so later calls
    agree; on a cluster an unset value is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="stockpulse-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
