"""Values worked out by hand for ranks, field readers, retention, ingest and the ledger.

All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stockpulse.functions import jsonfields as J
from stockpulse.functions.common import dense_rank_desc
from stockpulse.operators.models import reorder_plan
from stockpulse.streaming import jobs


def test_dense_rank_over_many_values_and_partitions(spark):
    values = spark.range(60_000).select((F.col("id") * 7919 % 50_021).alias("v"))
    ranked = dense_rank_desc(values, "v", "r", partitions=7).distinct().collect()
    wanted = {v: i + 1 for i, v in enumerate(sorted({r.v for r in ranked}, reverse=True))}
    assert len(ranked) == len(wanted) and all(r.r == wanted[r.v] for r in ranked)


def test_only_whole_times_without_zone_are_read(spark):
    texts = ["2026-03-31T10:00:00", "2026-03-31T10:00:00.123", "2026-03-31T10:00:00Z",
             "2026-03-31T10:00:00+02:00", "2026-03-31", "2026", "T10:00", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    read = {r.i for r in df.where(J.iso_time(F.col("t")).isNotNull()).collect()}
    assert read == {0, 1}


def test_number_literal_is_the_top_level_one(spark):
    text = '{"old": {"rmse": 1.0}, "rmse": 2.50}'
    df = spark.createDataFrame([(text,)], "t string")
    v = F.try_parse_json("t")
    assert df.select(J.literal_text(F.col("t"), v, "rmse").alias("x")).first().x == "2.50"


def test_order_quantity_of_three_forecasts(spark):
    forecasts = spark.sql("select date '2026-04-01' + i as date_key, 's' as store_key, 'p' as product_key, "
                          "cast(if(i = 0, 6, 7) as decimal(10,2)) as predicted_demand "
                          "from (select explode(sequence(0, 2)) as i)")
    stock = spark.sql("select 's' as store_key, 'p' as product_key, 0 as quantity_on_hand")
    assert reorder_plan(forecasts, stock).first().order_quantity == 200


def compact(number, price):
    return {"sale_id": f"s{number}", "product_id": "p", "store_id": "s", "quantity": 1, "price": price,
            "timestamp": "2026-03-31T10:00:00"}


def store(messages, path):
    """One Parquet file, as a topic dump."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(messages.toArrow(), path)


def test_ledger_is_the_same_however_batches_are_cut(spark, scratch):
    schema = ("topic string, partition int, offset bigint, event_id string, store_id string, product_id string, "
              "event_time timestamp, change int, previous_quantity int")
    events = [("t", 0, n, f"e{n}", "s", "p", dt.datetime.fromisoformat(f"2026-03-31T{at}"), change, 100)
              for n, at, change in ((1, "10:01:00", 5), (2, "09:59:00", -1), (3, "10:02:00", 2),
                                    (4, "10:01:30", -300), (5, "10:20:00", 7), (6, "10:18:00", -2))]
    expected = {"e2": 99, "e1": 104, "e4": 0, "e3": 2, "e6": 0, "e5": 7}
    for size in (6, 3, 1):
        state, levels = jobs.LedgerState(f"{scratch}/{size}"), {}
        for batch in range(0, 6, size):
            found, late = state.apply(spark.createDataFrame(events[batch:batch + size], schema), batch)
            levels.update({r.event_id: r.level for r in found.collect()})
            assert late.count() == 0
        assert levels == expected
    _, late = state.apply(spark.createDataFrame([events[0][:2] + (9, "e9") + events[0][4:]], schema), 6)
    assert [r.event_id for r in late.collect()] == ["e9"]
