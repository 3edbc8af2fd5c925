"""Models beat a mean predictor on a planted signal, reload exactly, and the
forecast, registry and reorder rules hold."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import features as FE
from stockpulse.operators import models as M


@pytest.fixture(scope="module")
def planted_sales(spark):
    """Made-up daily sales for 6 store-product pairs over 120 days, with demand
    that depends on the weekday and the pair, plus noise."""
    rnd = random.Random(11)
    rows = []
    start = dt.datetime(2025, 11, 1, 12)
    for pair in range(6):
        for d in range(120):
            day = start + dt.timedelta(days=d)
            base = 3 + pair * 2 + (6 if day.weekday() >= 5 else 0)
            qty = max(1, int(base + rnd.gauss(0, 1)))
            rows.append((f"sale{pair}_{d}", day.date(), f"P{pair % 3}", f"S{pair // 3}", qty,
                         qty * 10.0, day, f"C{rnd.randrange(50)}"))
    schema = ("sale_id string, date_key date, product_key string, store_key string, "
              "quantity int, revenue double, transaction_time timestamp, customer_id string")
    df = spark.createDataFrame(rows, schema)
    return (df.withColumn("revenue", F.col("revenue").cast("decimal(10,2)"))
            .withColumn("unit_price", F.lit(10).cast("decimal(10,2)")))


@pytest.fixture(scope="module")
def catalogs(spark):
    products = spark.createDataFrame(
        [("P0", "Toys", "B1"), ("P1", "Home", "B2"), ("P2", "Toys", None)],
        "product_key string, category string, brand string")
    stores = spark.createDataFrame([("S0", "North"), ("S1", "South")],
                                   "store_key string, region string")
    return products, stores


def test_demand_model_beats_mean_and_reloads(spark, planted_sales, catalogs, scratch):
    products, stores = catalogs
    daily = FE.daily_demand(planted_sales, products, stores)
    feats = FE.demand_features(daily).persist()
    assert feats.count() == 6 * (120 - 30)
    trained = M.train_demand_model(feats)
    assert trained.rmse <= trained.baseline_rmse
    assert trained.test_predictions.where("prediction < 0").count() == 0
    share = trained.test_rows / (trained.test_rows + trained.train_rows)
    assert 0.1 < share < 0.3
    path = M.save_model(trained.model, os.path.join(scratch, "demand"))
    again = M.load_model(path)
    a = trained.model.transform(feats).select("day", "store_key", "product_key", "prediction")
    b = again.transform(feats).select("day", "store_key", "product_key",
                                      F.col("prediction").alias("p2"))
    assert a.join(b, ["day", "store_key", "product_key"]).where("prediction != p2").count() == 0
    reg = M.registry_row(spark, trained, path, "1.0.0").first()
    imp = json.loads(reg["feature_importance"])
    assert abs(sum(imp.values()) - 1) < 1e-6 and min(imp.values()) >= 0
    assert json.loads(reg["model_metrics"])["rmse"] == pytest.approx(trained.rmse)

    stock = spark.createDataFrame([("S0", "P0", 5), ("S0", "P1", 1000)],
                                  "store_key string, product_key string, quantity_on_hand int")
    fc = M.forecast_demand(again, daily, feats, stock, trained.rmse, "2026-02-28", "1.0.0", 7)
    rows = fc.collect()
    assert len(rows) == 6 * 7
    for r in rows:
        assert r["predicted_demand"] >= 0 and 0 <= r["stock_out_risk_score"] <= 1
        assert r["confidence_low"] == pytest.approx(max(0.0, r["predicted_demand"]
                                                       - 1.96 * trained.rmse))
    covered = [r for r in rows if (r["store_key"], r["product_key"]) == ("S0", "P1")]
    assert all(r["stock_out_risk_score"] == 0 for r in covered)
    uncovered = sorted((r for r in rows if (r["store_key"], r["product_key"]) == ("S0", "P0")),
                       key=lambda r: r["date_key"])
    assert uncovered[-1]["stock_out_risk_score"] >= uncovered[0]["stock_out_risk_score"]


def test_stock_model_beats_mean(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        avg_stock = rnd.uniform(10, 200)
        total = int(avg_stock * rnd.uniform(0.5, 1.5))
        rows.append((f"S{i % 7}", f"P{i}", avg_stock, rnd.uniform(0, 20), total,
                     rnd.randrange(1, 50), rnd.uniform(1, 30)))
    feats = spark.createDataFrame(rows, "store_key string, product_key string, "
                                        "avg_stock_level double, stock_volatility double, "
                                        "total_sales long, sales_count long, avg_price double")
    trained = M.train_stock_model(feats)
    assert trained.rmse <= trained.baseline_rmse
    assert trained.test_predictions.columns == ["store_key", "product_key", "optimal_stock",
                                                "prediction"]


def test_reorder_plan_rules(spark):
    preds = spark.createDataFrame(
        [("S1", "P1", dt.date(2026, 4, 1), 10.0), ("S1", "P1", dt.date(2026, 4, 7), 20.0),
         ("S1", "P1", dt.date(2026, 4, 8), 99.0), ("S2", "P2", dt.date(2026, 4, 2), 1.0)],
        "store_key string, product_key string, date_key date, predicted_demand double")
    stock = spark.createDataFrame([("S1", "P1", 40), ("S2", "P2", 100)],
                                  "store_key string, product_key string, quantity_on_hand int")
    rows = {r["store_key"]: r for r in M.reorder_plan(preds, stock, "2026-04-01", 2).collect()}
    a = rows["S1"]
    assert a["avg_daily_demand"] == 15 and a["safety_stock"] == 45
    assert a["reorder_point"] == pytest.approx(1.2 * 15 * 2 + 45)
    assert a["order_quantity"] == 450 - 40
    assert rows["S2"]["order_quantity"] == 0
