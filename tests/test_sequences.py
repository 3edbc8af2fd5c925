"""The skew-safe per-key helpers equal their plain forms on random data."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockpulse.functions.common import dense_rank_desc
from stockpulse.operators import alerts as A


def _rows(seed, n=600, keys=4, null_key=True):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 25)
    rows = []
    for i in range(n):
        k = rnd.randrange(keys)
        store = None if (null_key and k == 0) else f"S{k}"
        # Key 1 is hot: it takes most rows, packed into few minutes.
        if k == 1:
            ts = base + dt.timedelta(seconds=rnd.randrange(0, 900))
        else:
            ts = base + dt.timedelta(seconds=rnd.randrange(0, 7200))
        # Repeated times make ties that the id must break.
        if rnd.random() < 0.1 and rows:
            ts = rows[-1][2]
        amount = None if rnd.random() < 0.05 else round(rnd.uniform(1, 500), 2)
        rows.append((store, "P1", ts, f"id{i:05d}", i, amount, rnd.randrange(-40, 40)))
    return rows


SCHEMA = ("store_id string, product_id string, ts timestamp, id string, offset int, "
          "amount double, change int")


def _ledger_loop(rows):
    """Brute force: apply level = max(0, level + change) in order per key."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault((r["store_id"], r["product_id"]), []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r["event_time"], r["event_id"], r["topic"], r["partition"],
                               r["offset"]))
        level = rs[0]["previous_quantity"] or 0
        for r in rs:
            level = max(0, level + r["change"])
            out[r["offset"]] = level
    return out


def test_stock_ledger_on_messages(spark, sf_tiny):
    from stockpulse.operators import parsing as P
    from stockpulse.sources.warehouse import Warehouse
    m = Warehouse(spark, sf_tiny).messages
    moves = P.movement_events(m).where(F.col("event_time").isNotNull()
                                       & F.col("quantity_change").isNotNull())
    sales = P.normalize_sales(m).where(F.col("sale_timestamp").isNotNull()
                                       & F.col("quantity").isNotNull())
    got = A.stock_ledger(P.movement_events(m), P.normalize_sales(m), bucket_seconds=600)
    rows = [dict(r.asDict(), change=r["quantity_change"]) for r in moves.collect()]
    rows = [dict(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                 event_id=r["inventory_id"], store_id=r["store_id"], product_id=r["product_id"],
                 event_time=r["event_time"], change=r["quantity_change"],
                 previous_quantity=r["previous_quantity"]) for r in rows]
    rows += [dict(topic=r["topic"], partition=r["partition"], offset=r["offset"],
                  event_id=r["sale_id"], store_id=r["store_id"], product_id=r["product_id"],
                  event_time=r["sale_timestamp"], change=-r["quantity"], previous_quantity=None)
             for r in sales.collect()]
    # Offsets repeat across topics, so compare on (id, time, change, level).
    exp = []
    by_key = {}
    for r in rows:
        by_key.setdefault((r["store_id"], r["product_id"]), []).append(r)
    for rs in by_key.values():
        rs.sort(key=lambda r: (r["event_time"], r["event_id"], r["topic"], r["partition"],
                               r["offset"]))
        level = rs[0]["previous_quantity"] or 0
        for r in rs:
            level = max(0, level + r["change"])
            exp.append((r["event_id"], r["event_time"], r["change"], level))
    g = sorted((r["event_id"], r["event_time"], r["change"], r["level"]) for r in got.collect())
    assert g == sorted(exp)
    assert len(g) > 0


def test_dense_rank_desc_matches_window(spark):
    rnd = random.Random(7)
    vals = [(i, rnd.choice([None, 1.0, 2.0, 2.0, 3.5, 10.0, rnd.random()])) for i in range(300)]
    df = spark.createDataFrame(vals, "id int, v double")
    got = {r["id"]: r["r"] for r in dense_rank_desc(df, "v", "r", partitions=7).collect()}
    plain = df.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    exp = {r["id"]: r["r"] for r in plain.collect()}
    assert got == exp


def test_stock_features_equal_pair_join(spark):
    from stockpulse.operators.features import stock_features
    rnd = random.Random(3)
    inv = [(f"S{rnd.randrange(3)}", f"P{rnd.randrange(3)}", rnd.randrange(-5, 50))
           for _ in range(60)]
    sal = [(f"S{rnd.randrange(3)}", f"P{rnd.randrange(4)}", rnd.randrange(-2, 6),
            round(rnd.uniform(1, 20), 2)) for _ in range(80)]
    i = spark.createDataFrame(inv, "store_key string, product_key string, quantity_on_hand int")
    s = spark.createDataFrame(sal, "store_key string, product_key string, quantity int, "
                                   "unit_price double")
    got = {(r["store_key"], r["product_key"]): r for r in stock_features(i, s).collect()}
    pairs = {}
    for a in inv:
        for b in sal:
            if a[:2] == b[:2]:
                pairs.setdefault(a[:2], []).append((a[2], b[2], b[3]))
    assert set(got) == set(pairs)
    for k, ps in pairs.items():
        g = got[k]
        q = [p[0] for p in ps]
        assert g["sales_count"] == len(ps)
        assert g["total_sales"] == sum(p[1] for p in ps)
        assert g["stock_out_events"] == sum(1 for x in q if x <= 0)
        assert abs(g["avg_stock_level"] - statistics.mean(q)) < 1e-9
        if len(q) > 1:
            assert abs(g["stock_volatility"] - statistics.stdev(q)) < 1e-6
        else:
            assert g["stock_volatility"] is None
        assert abs(g["avg_price"] - statistics.mean(p[2] for p in ps)) < 1e-9
