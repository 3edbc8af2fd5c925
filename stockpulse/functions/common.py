"""Column helpers shared by the operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import cut_lineage

# Alert severities, least to most severe; sorting uses this rank, not the text.
SEVERITY_ORDER = ("INFO", "LOW", "MEDIUM", "HIGH", "CRITICAL")

# Model types in registry display order.
MODEL_TYPE_ORDER = ("DEMAND_FORECASTING", "STOCK_OPTIMIZATION", "ANOMALY_DETECTION")

DEFAULT_AS_OF_DATE = "2026-04-01"
DEFAULT_AS_OF = "2026-04-01 00:00:00"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den as double; 0 when the divisor is 0 or NULL."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def avg_double(c) -> Column:
    """Mean computed exactly (decimal-aware), returned as double."""
    return F.avg(col(c)).cast("double")


def non_empty(c) -> Column:
    """The value, or NULL when it is '' (anonymous customers, missing methods)."""
    return F.when(col(c) != F.lit(""), col(c))


def distinct_count(c, exact: bool = True) -> Column:
    """Distinct non-null values, exact or HyperLogLog++ estimated (5% error)."""
    return F.count_distinct(col(c)) if exact else F.approx_count_distinct(col(c))


def severity_rank(c) -> Column:
    """1 for INFO up to 5 for CRITICAL; 0 for anything else."""
    return F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), col(c))


def model_type_rank(c) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in MODEL_TYPE_ORDER]), col(c))


def money_text(c) -> Column:
    """A number written with exactly two decimals, rounded half up to cents."""
    return F.round(col(c).cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")


def as_timestamp(value) -> Column:
    """A timestamp literal from text, a datetime or a date (UTC)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp")


def as_date(value) -> Column:
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.to_date(F.lit(str(value)))


def start_of_day(ts: Column) -> Column:
    return F.date_trunc("day", ts)


def dense_rank_desc(df: DataFrame, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = dense rank of ``value``, largest first, NULLs sharing the last rank.

    A plain ``dense_rank().over(Window.orderBy(...))`` moves every row into one
    task. Here rows are range-partitioned on the value (equal values always land
    in the same partition), ranked locally, and each partition's local ranks are
    shifted by the number of distinct values in the partitions before it. The
    shift table has one row per partition, so its broadcast is bounded by the
    partition count. Range boundaries come from a sample and differ each time the
    partitioning is planned, so the locally ranked rows are stored once, and both
    the shifts and the result are read from that copy.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc_nulls_last()
    ranged = df.repartitionByRange(n, order).withColumn("_rank_part", F.spark_partition_id())
    local = cut_lineage(ranged.withColumn(
        "_local_rank", F.dense_rank().over(Window.partitionBy("_rank_part").orderBy(order))))
    sizes = local.groupBy("_rank_part").agg(F.max("_local_rank").alias("_distinct"))
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_rank_part", F.coalesce(F.sum("_distinct").over(before), F.lit(0))
                          .alias("_shift"))
    return (local.join(F.broadcast(shifts), "_rank_part")
            .withColumn(name, (F.col("_local_rank") + F.col("_shift")).cast("int"))
            .drop("_rank_part", "_local_rank", "_shift"))


def rows_before(df: DataFrame, order: Column, name: str) -> DataFrame:
    """Add ``name`` = number of rows that come strictly before a row in ``order``.

    As in ``dense_rank_desc``, equal values meet in one range of values, each range is
    ranked by its own task, and a table with one row per range tells how many rows the
    ranges before it hold."""
    ranged = cut_lineage(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    place = F.rank().over(Window.partitionBy("_range").orderBy(order)) - 1
    return (ranged.withColumn("_place", place).join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_range", "_place", "_start"))
