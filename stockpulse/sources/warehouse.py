"""Readers for the warehouse star schema and its status tables.

Every table is one Parquet dataset named after the table under a root folder
(``<root>/<name>.parquet``). Readers are lazy: filters and projections applied
later reach the Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.session import apply_runtime_conf

STAR_TABLES = (
    "dim_store", "dim_product", "fact_sales", "fact_inventory",
    "fact_ml_predictions", "model_registry", "job_runs", "user_scopes",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(root, name))


def unique_sales(sales: DataFrame) -> DataFrame:
    """``fact_sales`` with stored copies of a sale removed.

    Copies are whole-row duplicates sharing a ``sale_id``; one is kept. The
    de-duplication is an aggregation on ``sale_id`` with a map-side partial
    phase, and columns not used downstream are pruned before the shuffle.
    """
    return sales.dropDuplicates(["sale_id"])


def unique_inventory(inventory: DataFrame) -> DataFrame:
    """``fact_inventory`` with stored copies of an observation removed."""
    return inventory.dropDuplicates(["inventory_id"])


class Warehouse:
    """Lazy handles on the star schema tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        apply_runtime_conf(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def stores(self) -> DataFrame:
        return self.table("dim_store")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def sales(self) -> DataFrame:
        """Sales with copies of a sale removed."""
        return unique_sales(self.table("fact_sales"))

    @property
    def sales_stored(self) -> DataFrame:
        """Sales as stored, copies included."""
        return self.table("fact_sales")

    @property
    def inventory(self) -> DataFrame:
        """Stock observations with copies removed."""
        return unique_inventory(self.table("fact_inventory"))

    @property
    def inventory_stored(self) -> DataFrame:
        return self.table("fact_inventory")

    @property
    def predictions(self) -> DataFrame:
        return self.table("fact_ml_predictions")

    @property
    def registry(self) -> DataFrame:
        return self.table("model_registry")

    @property
    def job_runs(self) -> DataFrame:
        return self.table("job_runs")

    @property
    def user_scopes(self) -> DataFrame:
        return self.table("user_scopes")

    @property
    def messages(self) -> DataFrame:
        """The message envelopes, spread over the session's task slots.

        Parsing payloads is the heaviest per-row work. A large message table
        scans as many tasks (one or more per file and row group) and is used
        as is; only a scan with fewer partitions than the session's
        parallelism is spread by a round-robin repartition first.
        """
        return spread(self.table("broker_messages"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that yields fewer partitions than the task slots."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
