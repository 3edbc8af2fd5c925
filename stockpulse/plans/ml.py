"""Feature, training, forecasting and planning jobs over the star schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.common import DEFAULT_AS_OF_DATE
from stockpulse.operators import features as FE
from stockpulse.operators import kpis as K
from stockpulse.operators import models as M
from stockpulse.session import cut_lineage, run_dir
from stockpulse.operators import recommendations as R
from stockpulse.sources.sinks import append_run, write_json_report, write_table
from stockpulse.sources.warehouse import Warehouse

MODEL_VERSION = "1.0.0"


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product, store and day with catalog attributes: the demand model's training
    grain."""
    w = Warehouse(spark, root)
    return FE.daily_demand(w.sales, w.products, w.stores)


def demand_features(spark: SparkSession, root: str) -> DataFrame:
    """Lagged and rolling demand, calendar and price features per product, store and day."""
    return FE.demand_features(daily_demand(spark, root))


def stock_features(spark: SparkSession, root: str) -> DataFrame:
    """Stock and sales aggregates per store and product (mean, spread and low share of stock;
    units and sales), without pairing rows."""
    w = Warehouse(spark, root)
    return FE.stock_features(w.inventory, w.sales)


def train_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Trains the random-forest demand model on demand features, saves it and returns its held-out
    predictions."""
    trained = M.train_demand_model(write_table(demand_features(spark, root), "demand_features"))
    M.save_model(trained.model, f"{run_dir(spark, 'models')}/demand_model")
    return trained.test_predictions


def stock_model_training(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trains the gradient-boosted stock-level model on stock features, saves it and returns its
    held-out predictions."""
    trained = M.train_stock_model(write_table(stock_features(spark, root), "stock_features"))
    base = out or run_dir(spark, "models")
    M.save_model(trained.model, f"{base}/stock_model")
    return trained.test_predictions


def _lasting(out: str | None, table: str) -> str | None:
    """Where all runs keep a table: below ``out``, or by default in the shared folder."""
    return f"{out}/{table}" if out else None


def _train_all(spark: SparkSession, root: str, version: str, out: str | None):
    """Train and save both models in a folder of this run, and add them to the registry."""
    base = f"{out}/runs/{uuid.uuid4().hex}" if out else run_dir(spark, "training")
    feats = write_table(demand_features(spark, root), "demand_features", f"{base}/demand_features")
    stock = write_table(stock_features(spark, root), "stock_features", f"{base}/stock_features")
    demand = M.train_demand_model(feats)
    stockm = M.train_stock_model(stock)
    paths = {}
    for t in (demand, stockm):
        paths[t.model_type] = M.save_model(t.model, f"{base}/models/{t.model_type.lower()}")
    rows = M.registry_row(spark, demand, paths[demand.model_type], version).unionByName(
        M.registry_row(spark, stockm, paths[stockm.model_type], version))
    return feats, demand, paths, append_run(rows, "model_registry", _lasting(out, "model_registry")), stockm


def model_registration(spark: SparkSession, root: str, version: str = MODEL_VERSION,
                       out: str | None = None) -> DataFrame:
    """Train both models, save them and add one row per model to the registry, which keeps the
    rows and models of earlier runs; returns the new rows."""
    return _train_all(spark, root, version, out)[3]


def _store_forecast(spark: SparkSession, root: str, feats: DataFrame, path: str, rmse: float, as_of, horizon: int,
                    version: str, out: str | None) -> DataFrame:
    """Forecast with a saved demand model and add the rows to the predictions table."""
    latest = K.latest_inventory(Warehouse(spark, root).inventory_stored)
    forecast = M.forecast_demand(M.load_model(path), daily_demand(spark, root), feats, latest, rmse,
                                 as_of, version, horizon, checkpoint=cut_lineage)
    return append_run(forecast, "fact_ml_predictions", _lasting(out, "fact_ml_predictions"))


def demand_forecast_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE,
                        horizon: int = 7, version: str = MODEL_VERSION,
                        out: str | None = None) -> DataFrame:
    """Forecast the next ``horizon`` days with the saved demand model and add the forecasts to
    the predictions table, which keeps those of earlier runs; returns the new ones."""
    base = f"{out}/runs/{uuid.uuid4().hex}" if out else run_dir(spark, "forecast")
    feats = write_table(demand_features(spark, root), "demand_features", f"{base}/features")
    trained = M.train_demand_model(feats)
    path = M.save_model(trained.model, f"{base}/models/demand_forecasting")
    return _store_forecast(spark, root, feats, path, trained.rmse, as_of, horizon, version, out)


def store_recommendations(spark: SparkSession, root: str, count: int = 10, out: str | None = None) -> DataFrame:
    """For every store the products it has never sold that fit it best, learnt from what all stores sell."""
    base = out or run_dir(spark, "recommendations")
    pairs = write_table(R.units_sold(Warehouse(spark, root).sales), "units_sold", f"{base}/units_sold")
    write_json_report(R.held_out_error(pairs), f"{base}/held_out_error")
    model = M.save_model(R.fit_recommender(pairs), f"{base}/model")
    return R.recommend(M.load_model(model), pairs, count)


def demand_training_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE,
                        version: str = MODEL_VERSION, out: str | None = None) -> DataFrame:
    """Weekly training: both models trained, saved, registered, and the next
    seven days forecast; returns row counts and held-out error per model."""
    feats, demand, paths, _, stockm = _train_all(spark, root, version, out)
    _store_forecast(spark, root, feats, paths[demand.model_type], demand.rmse, as_of, 7, version, out)
    rows = [(t.model_type, t.train_rows, t.test_rows, t.rmse) for t in (demand, stockm)]
    return spark.createDataFrame(rows, "model_type string, train_rows bigint, test_rows bigint, "
                                       "rmse double")


def reorder_plan(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF_DATE,
                 lead_days: int = 2) -> DataFrame:
    """Safety stock, reorder point and order quantity per store and product from the next seven
    days of forecasts and the newest stock."""
    w = Warehouse(spark, root)
    latest = K.latest_inventory(w.inventory_stored)
    return M.reorder_plan(w.predictions, latest, as_of, lead_days)


def stock_model_rows(spark: SparkSession, root: str) -> DataFrame:
    return M.stock_training_rows(stock_features(spark, root)).select(
        "store_key", "product_key", F.col("optimal_stock"))
