"""Demand and stock regression models, forecasting, registry and reordering.

Models are MLlib pipelines trained on Spark: a 100-tree random forest of depth
10 for daily demand and 100 boosted rounds of depth 6 for the stock level, each
on a seeded 80/20 random split.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.common import as_date

CATEGORICAL = ("category", "brand", "region")
DEMAND_NUMERIC = ("day_of_week", "month", "is_weekend", "avg_unit_price", "demand_lag_1",
                  "demand_lag_7", "demand_lag_30", "rolling_avg_7", "rolling_avg_30")
STOCK_NUMERIC = ("avg_stock_level", "stock_volatility", "total_sales", "sales_count", "avg_price")
SEED = 42


@dataclass
class TrainedModel:
    model: PipelineModel
    model_type: str
    train_rows: int
    test_rows: int
    rmse: float
    baseline_rmse: float
    seconds: float
    test_predictions: DataFrame
    feature_names: list


def rmse(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Root mean squared error as a one-row frame."""
    return df.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))


def demand_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
           for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(DEMAND_NUMERIC),
                          outputCol="features", handleInvalid="keep")
    # Leaves need at least 10 rows: daily demand is noisy and the smallest
    # stores and products have few sale days, so single-row leaves overfit.
    rf = RandomForestRegressor(featuresCol="features", labelCol="daily_demand", numTrees=100,
                               maxDepth=10, minInstancesPerNode=10, seed=SEED)
    return Pipeline(stages=[*idx, ohe, vec, rf])


def stock_pipeline() -> Pipeline:
    vec = VectorAssembler(inputCols=list(STOCK_NUMERIC), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="optimal_stock", maxIter=100,
                       maxDepth=6, seed=SEED)
    return Pipeline(stages=[vec, gbt])


def _feature_names(model: PipelineModel, sample: DataFrame) -> list:
    meta = sample.schema["features"].metadata.get("ml_attr", {})
    names = {}
    for group in meta.get("attrs", {}).values():
        for a in group:
            names[a["idx"]] = a["name"]
    size = meta.get("num_attrs", len(names))
    return [names.get(i, f"f{i}") for i in range(size)]


def split_by_key(data: DataFrame, keys: list, test_share: float = 0.2, seed: int = SEED):
    """A seeded random split on a hash of each row's key.

    ``randomSplit`` draws per partition, so its result changes with the
    partitioning of the input; hashing the key gives the same rows to the
    same side however the data is partitioned or retried.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(10_000))
    cut = int(round(test_share * 10_000))
    return data.where(bucket >= cut), data.where(bucket < cut)


def _fit(data: DataFrame, label: str, pipeline: Pipeline, model_type: str, keys: list
         ) -> TrainedModel:
    train, test = split_by_key(data, keys)
    train = train.persist()
    started = time.time()
    model = pipeline.fit(train)
    seconds = time.time() - started
    scored = model.transform(test)
    pred = scored.select(*keys, label, F.greatest(F.col("prediction"), F.lit(0.0))
                         .alias("prediction"))
    mean = train.agg(F.avg(label).alias("m"))
    stats = (pred.crossJoin(mean)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sqrt(F.avg(F.pow(F.col(label) - F.col("prediction"), 2))).alias("rmse"),
                  F.sqrt(F.avg(F.pow(F.col(label) - F.col("m"), 2))).alias("base"))
             .first())
    names = _feature_names(model, scored.limit(1))
    n_train = train.count()
    train.unpersist()
    return TrainedModel(model, model_type, n_train, int(stats["n"]), float(stats["rmse"] or 0.0),
                        float(stats["base"] or 0.0), seconds, pred, names)


def train_demand_model(features: DataFrame) -> TrainedModel:
    return _fit(features, "daily_demand", demand_pipeline(), "DEMAND_FORECASTING",
                ["product_key", "store_key", "day"])


def stock_training_rows(features: DataFrame) -> DataFrame:
    """Stock features with the label ``optimal_stock = total_sales / 30 * 2``;
    rows with a NULL feature are left out of both sets."""
    df = features.withColumn("optimal_stock", F.col("total_sales") / 30.0 * 2)
    return df.dropna(subset=list(STOCK_NUMERIC))


def train_stock_model(features: DataFrame) -> TrainedModel:
    return _fit(stock_training_rows(features), "optimal_stock", stock_pipeline(),
                "STOCK_OPTIMIZATION", ["store_key", "product_key"])


def save_model(model: PipelineModel, path: str) -> str:
    """Save straight to the target folder (overwriting) so it reloads as is."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def registry_row(spark: SparkSession, trained: TrainedModel, path: str, version: str
                 ) -> DataFrame:
    """One model registry row for a trained model."""
    last = trained.model.stages[-1]
    imp = last.featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    importance = {name: v / total for name, v in zip(trained.feature_names, imp)}
    metrics = {"rmse": trained.rmse, "baseline_rmse": trained.baseline_rmse,
               "test_rows": trained.test_rows}
    now = _dt.datetime.now(_dt.timezone.utc)
    row = (str(uuid.uuid4()), trained.model_type, now.date(), json.dumps(metrics),
           json.dumps(importance), path, int(round(trained.seconds)), int(trained.train_rows),
           version, now)
    schema = ("model_id string, model_type string, training_date date, model_metrics string, "
              "feature_importance string, model_path string, training_duration_seconds int, "
              "training_data_size bigint, model_version string, created_at timestamp")
    return spark.createDataFrame([row], schema)


def forecast_demand(model: PipelineModel, daily: DataFrame, features: DataFrame,
                    latest_stock: DataFrame, rmse_value: float, as_of, version: str,
                    horizon: int = 7, checkpoint=None) -> DataFrame:
    """Recursive daily forecast for every key that has a demand feature row.

    Each key carries its last 30 daily demands (days with sales) as an array;
    every step builds that day's lag and trailing-mean features from the array,
    scores it, and appends the prediction, so each day feeds the next. Bounds
    are 1.96 held-out RMSE around the prediction (floored at 0); the stock-out
    risk is the share of cumulative predicted demand the newest stock does not
    cover.
    """
    keys = ["store_key", "product_key"]
    has_features = features.select(*keys).distinct()
    hist = daily.join(has_features, keys, "left_semi")
    state = hist.groupBy(*keys).agg(
        F.max_by(F.struct("category", "brand", "region", "avg_unit_price"), F.col("day"))
        .alias("attrs"),
        F.slice(F.transform(F.array_sort(F.collect_list(F.struct("day", "daily_demand"))),
                            lambda s: s["daily_demand"].cast("double")), -30, 30)
        .alias("hist"))
    # A key's history is cut to its last 30 sale days in the aggregate above;
    # collect_list per key is bounded by the calendar (one row per sale day).
    state = state.select(*keys, "attrs.*", "hist")
    start = as_date(as_of)
    out = None
    for step in range(1, horizon + 1):
        day = F.date_add(start, step)
        h = F.col("hist")
        feats = state.select(
            *keys, "category", "brand", "region", "avg_unit_price", "hist",
            day.alias("day"), F.dayofweek(day).alias("day_of_week"), F.month(day).alias("month"),
            F.when(F.dayofweek(day).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
            F.element_at(h, -1).alias("demand_lag_1"),
            F.when(F.size(h) >= 7, F.element_at(h, -7)).alias("demand_lag_7"),
            F.when(F.size(h) >= 30, F.element_at(h, -30)).alias("demand_lag_30"),
            _mean_last(h, 7).alias("rolling_avg_7"), _mean_last(h, 30).alias("rolling_avg_30"))
        scored = model.transform(feats).withColumn(
            "predicted_demand", F.greatest(F.col("prediction"), F.lit(0.0)))
        step_out = scored.select(*keys, F.col("day").alias("date_key"), "predicted_demand")
        state = scored.select(*keys, "category", "brand", "region", "avg_unit_price",
                              F.slice(F.concat(F.col("hist"), F.array("predicted_demand")),
                                      -30, 30).alias("hist"))
        if checkpoint is not None:
            state = checkpoint(state)
            step_out = checkpoint(step_out)
        out = step_out if out is None else out.unionByName(step_out)
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("_cum", F.sum("predicted_demand").over(w))
    out = out.join(latest_stock.select(*keys, F.col("quantity_on_hand").alias("_stock")), keys,
                   "left")
    stock = F.coalesce(F.col("_stock"), F.lit(0)).cast("double")
    uncovered = F.greatest(F.col("_cum") - stock, F.lit(0.0))
    risk = F.when(F.col("_cum") > 0, F.least(uncovered / F.col("_cum"), F.lit(1.0))) \
        .otherwise(F.lit(0.0))
    band = 1.96 * rmse_value
    return out.select("date_key", *keys, "predicted_demand",
                      F.greatest(F.col("predicted_demand") - band, F.lit(0.0))
                      .alias("confidence_low"),
                      (F.col("predicted_demand") + band).alias("confidence_high"),
                      F.round(risk, 2).alias("stock_out_risk_score"),
                      F.lit(version).alias("model_version"))


def _mean_last(arr, n):
    tail = F.slice(arr, -n, n)
    return F.when(F.size(tail) > 0, F.aggregate(tail, F.lit(0.0), lambda a, x: a + x)
                  / F.size(tail))


def reorder_plan(predictions: DataFrame, latest_stock: DataFrame, as_of="2026-04-01",
                 lead_days: int = 2, safety_days: int = 3, buffer: float = 1.2,
                 max_days: int = 30) -> DataFrame:
    """Safety stock, reorder point and order quantity per (store, product).

    For mean daily forecast ``d`` over the seven days from ``as_of``: safety
    stock ``3d``; reorder point ``1.2 * d * lead_days + 3d``; at or below it,
    order up to ``30d``.
    """
    keys = ["store_key", "product_key"]
    start = as_date(as_of)
    d = (predictions.where((F.col("date_key") >= start) & (F.col("date_key") <= F.date_add(start, 6)))
         .groupBy(*keys).agg(F.sum("predicted_demand").cast("double").alias("_total"),
                             F.count("predicted_demand").alias("_days")))
    # Every figure is a multiple of the exact sum, divided last, so that a whole number
    # of units stays whole.
    d = d.withColumn("avg_daily_demand", F.try_divide("_total", "_days"))
    df = d.join(latest_stock.select(*keys, F.col("quantity_on_hand").alias("current_stock")),
                keys)
    dd = F.col("avg_daily_demand")
    safety = dd * safety_days
    rop = dd * buffer * lead_days + safety
    upto = F.try_divide(F.col("_total") * max_days, F.col("_days"))
    need = F.ceil(upto - F.col("current_stock"))
    qty = F.when((F.col("current_stock") <= rop) & (need > 0), need).otherwise(F.lit(0))
    return df.select(*keys, "avg_daily_demand", "current_stock", safety.alias("safety_stock"),
                     rop.alias("reorder_point"), upto.alias("order_up_to"),
                     qty.cast("bigint").alias("order_quantity"))
