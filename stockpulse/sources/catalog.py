"""Catalog files kept as JSON arrays (stores, products, categories, brands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_SCHEMA = T.StructType([
    T.StructField("store_key", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("square_footage", T.IntegerType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("created_date", T.TimestampType()),
])


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a JSON-array file read with a declared schema.

    Field names match exactly; a missing field is NULL; a missing file gives
    an empty table with the same columns instead of an error.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("multiLine", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
            .json(path))


def read_store_catalog(spark: SparkSession, path: str) -> DataFrame:
    return read_json_array(spark, path, STORE_SCHEMA)


# Category and brand catalogs kept as JSON arrays next to the stores.
CATEGORY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in
                                ("category_key", "category_name", "description", "created_date")])
BRAND_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in
                             ("brand_key", "brand_name", "category_key", "description",
                              "created_date")])
PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_key", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_key", T.StringType()),
    T.StructField("brand_key", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("cost_price", T.DoubleType()),
    T.StructField("shelf_life_days", T.IntegerType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("created_date", T.StringType()),
])


def read_category_catalog(spark: SparkSession, path: str) -> DataFrame:
    return read_json_array(spark, path, CATEGORY_SCHEMA)


def read_brand_catalog(spark: SparkSession, path: str) -> DataFrame:
    return read_json_array(spark, path, BRAND_SCHEMA)


def read_product_catalog(spark: SparkSession, path: str) -> DataFrame:
    return read_json_array(spark, path, PRODUCT_SCHEMA)
