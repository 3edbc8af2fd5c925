"""Calendar dimension: one row per date with its calendar attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.common import as_date


def _calendar(df: DataFrame) -> DataFrame:
    """Calendar attributes of a ``date_key`` column.

    ``day_of_week`` counts Monday = 1 through Sunday = 7 and Saturday and Sunday
    are the weekend; no holiday calendar is loaded, so ``is_holiday`` is 0.
    """
    dow = F.weekday("date_key") + 1
    return df.select(
        "date_key", F.col("date_key").alias("full_date"), dow.alias("day_of_week"),
        F.month("date_key").alias("month"), F.quarter("date_key").alias("quarter"),
        F.year("date_key").alias("year"), F.lit(0).alias("is_holiday"),
        F.when(dow >= 6, 1).otherwise(0).alias("is_weekend"))


def date_dimension(spark: SparkSession, start="2024-01-01", days: int = 365) -> DataFrame:
    """``days`` consecutive dates from ``start``."""
    dates = spark.range(days).select(F.date_add(as_date(start), F.col("id").cast("int"))
                                     .alias("date_key"))
    return _calendar(dates)


def dates_spanned(facts: DataFrame, column: str = "date_key") -> DataFrame:
    """Every date from the earliest to the latest ``column`` value of a fact
    table, gaps included. The range comes from one aggregate (a single row)
    and is expanded by date, so its size is the calendar span, not the data."""
    bounds = facts.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    dates = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
    return _calendar(dates)
