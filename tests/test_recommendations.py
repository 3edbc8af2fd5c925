"""Recommended products and the lasting model registry."""

from __future__ import annotations

from collections import defaultdict

from stockpulse.operators import models as M
from stockpulse.operators import recommendations as R
from stockpulse.plans import ml


def test_recommendations_are_new_to_the_store_and_sold_by_many(spark, sf_small, scratch):
    rows = ml.store_recommendations(spark, sf_small, out=scratch).collect()
    sold, stores = defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{scratch}/units_sold").collect():
        sold[r.store_key].add(r.product_key)
        stores[r.product_key].add(r.store_key)
    ranks = defaultdict(list)
    for r in rows:
        ranks[r.store_key].append((r["rank"], -r.score, r.product_key))
        assert r.product_key in stores and r.product_key not in sold[r.store_key]
    assert set(ranks) == set(sold)
    for store, found in ranks.items():
        found.sort()
        assert [rank for rank, *_ in found] == list(range(1, min(10, len(stores) - len(sold[store])) + 1))
        assert [f[1:] for f in found] == sorted(f[1:] for f in found)
    mean = sum(len(s) for s in stores.values()) / len(stores)
    assert sum(len(stores[r.product_key]) for r in rows) / len(rows) > mean
    # The saved model gives the same scores, and its error was reported.
    again = R.recommend(M.load_model(f"{scratch}/model"), spark.read.parquet(f"{scratch}/units_sold"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert 0 < spark.read.json(f"{scratch}/held_out_error").first()["rmse"] < 1


def test_blocks_give_the_best_of_all_pairs(spark, monkeypatch):
    for name, size in (("_STORES", 3), ("_PRODUCTS", 7), ("_SCORES", 14)):
        monkeypatch.setattr(R, name, size)
    rows = [(f"S{s}", f"P{p}", float(1 + s * p % 5)) for s in range(8) for p in range(30) if (s * 7 + p * p) % 4 == 0]
    pairs = spark.createDataFrame(rows, "store_key string, product_key string, units double")
    model = R.fit_recommender(pairs, traits=4)
    everything = pairs.select("store_key").distinct().crossJoin(pairs.select("product_key").distinct())
    scored = model.transform(everything.join(pairs, R.PAIR, "left_anti")).collect()
    wanted = defaultdict(list)
    for r in scored:
        wanted[r.store_key].append((-r.prediction, r.product_key))
    found = R.recommend(model, pairs, 5)
    assert sorted(map(tuple, found.collect())) == sorted(
        (store, rank, product, -score) for store, best in wanted.items()
        for rank, (score, product) in enumerate(sorted(best)[:5], 1))


def test_registry_keeps_earlier_runs(spark, sf_tiny, scratch):
    first, second = (ml.model_registration(spark, sf_tiny, version=v, out=scratch).collect() for v in ("1", "2"))
    assert {r.model_version for r in first} == {"1"} and {r.model_version for r in second} == {"2"}
    stored = spark.read.parquet(f"{scratch}/model_registry")
    assert {r.model_id for r in stored.collect()} == {r.model_id for r in first + second}
    for r in first + second:
        assert M.load_model(r.model_path).stages
