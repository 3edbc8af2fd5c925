"""Products for stores to take up, learnt from what all stores sell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["store_key", "product_key"]
#: Stores and products that are scored with each other at a time, and most scores held at once.
_STORES, _PRODUCTS, _SCORES = 4096, 16384, 1 << 20


def units_sold(sales: DataFrame) -> DataFrame:
    """``units`` of each product that each store has sold, returns left out. ``sales`` must hold
    each sale once."""
    return sales.where(F.col("quantity") > 0).groupBy(*PAIR).agg(F.sum("quantity").cast("double").alias("units"))


def fit_recommender(pairs: DataFrame, traits: int = 16) -> PipelineModel:
    """Factorise the store-by-product table of units into ``traits`` hidden traits of each side.

    Units say how sure a preference is, not how strong it is, so the score of a pair is near 1
    where a store sells a product and near 0 where nothing suggests that it would."""
    numbers = [StringIndexer(inputCol=key, outputCol=f"{key}_number", handleInvalid="keep") for key in PAIR]
    factors = ALS(userCol="store_key_number", itemCol="product_key_number", ratingCol="units", implicitPrefs=True,
                  rank=traits, regParam=0.1, alpha=1.0, maxIter=8, seed=7)
    return Pipeline(stages=[*numbers, factors]).fit(pairs)


def held_out_error(pairs: DataFrame) -> DataFrame:
    """Root mean squared error of the score on a tenth of the pairs, kept from a model of the
    others; a pair that was sold should score 1. Stores and products new to the model score 0."""
    held = F.pmod(F.xxhash64(*PAIR), F.lit(10)) == 0
    known = pairs.where(~held)
    if known.isEmpty():
        return pairs.limit(0).agg(F.lit(None).cast("double").alias("rmse"), F.count("*").alias("pairs"))
    score = F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))
    return fit_recommender(known).transform(pairs.where(held)).agg(
        F.sqrt(F.avg(F.pow(1 - score, 2))).alias("rmse"), F.count("*").alias("pairs"))


def _best_unsold(count: int):
    """For rows of a block of stores, a block of products and the pairs sold among them: the
    ``count`` best unsold products of each store, of equal ones those that stand first."""
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                stores, products = (np.array([r["features"] for r in side], np.float32) for side in (row.stores, row.products))
                sold = np.zeros((0, 2), int) if row.sold is None else np.array([(r["store"], r["product"]) for r in row.sold])
                places = [{r["number"]: i for i, r in enumerate(side)} for side in (row.stores, row.products)]
                at = np.array([[places[0][s], places[1][p]] for s, p in sold], int).reshape(-1, 2)
                at = at[np.argsort(at[:, 0], kind="stable")]
                step = max(1, _SCORES // len(products))
                for first in range(0, len(stores), step):
                    part = stores[first:first + step]
                    scores = np.zeros((len(part), len(products)), np.float32)
                    # Trait by trait, as the model itself adds them up.
                    for trait in range(part.shape[1]):
                        scores += part[:, trait, None] * products[None, :, trait]
                    here = at[slice(*np.searchsorted(at[:, 0], [first, first + step]))]
                    scores[here[:, 0] - first, here[:, 1]] = -np.inf
                    least = np.partition(scores, -min(count, len(products)), axis=1)[:, -min(count, len(products))]
                    found = []
                    for i, line in enumerate(scores):
                        top = np.flatnonzero((line >= least[i]) & (line > -np.inf))
                        top = top[np.argsort(-line[top], kind="stable")][:count]
                        found += [(row.stores[first + i]["number"], row.products[j]["number"], float(line[j])) for j in top]
                    yield pd.DataFrame(found, columns=["store", "product", "score"])
    return best


def recommend(model: PipelineModel, pairs: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` products with the highest score for each store among those that others
    have sold and it has not; equal scores are ranked by product key.

    Every store is scored with every product, a block of each at a time, and only the best of
    a block leave the task, so what is moved grows with the catalogs and not with their pairs."""
    *numbers, factors = model.stages
    numbered = PipelineModel(numbers).transform(pairs.select(*PAIR)).select(
        *PAIR, *[F.col(f"{key}_number").cast("int").alias(name) for key, name in zip(PAIR, ("store", "product"))])
    keys, blocks = {}, {}
    for key, name, size, traits in (("store_key", "store", _STORES, factors.userFactors),
                                    ("product_key", "product", _PRODUCTS, factors.itemFactors)):
        keys[name] = numbered.select(key, name).distinct()
        rows = keys[name].join(traits, F.col(name) == F.col("id"))
        # In the order of their keys, by which equal scores are ranked.
        members = F.array_sort(F.collect_list(F.struct(key, F.col(name).alias("number"), "features")))
        blocks[name] = (rows.groupBy(F.floor(F.col(name) / size).alias(f"{name}_block"))
                        .agg(F.transform(members, lambda m: F.struct(m["number"], m["features"])).alias(f"{name}s")))
    ids = [f"{name}_block" for name in blocks]
    sold = (numbered.dropna().groupBy(F.floor(F.col("store") / _STORES).alias(ids[0]), F.floor(F.col("product") / _PRODUCTS).alias(ids[1]))
            .agg(F.collect_set(F.struct("store", "product")).alias("sold")))
    grid = blocks["store"].select(ids[0]).crossJoin(blocks["product"].select(ids[1]))
    grid = grid.join(sold, ids, "left").join(blocks["store"], ids[0]).join(blocks["product"], ids[1])
    tasks = 4 * pairs.sparkSession.sparkContext.defaultParallelism
    found = (grid.select("stores", "products", "sold").repartition(tasks)
             .mapInPandas(_best_unsold(count), "store int, product int, score float"))
    best = Window.partitionBy("store").orderBy(F.desc("score"), "product_key")
    return (found.join(keys["product"], "product").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .join(keys["store"], "store").select("store_key", "rank", "product_key", F.col("score").cast("double").alias("score")))
