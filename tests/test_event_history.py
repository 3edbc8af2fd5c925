"""Stored raw events and sales in context: the same rows for any order of arrival and after restarts."""

from __future__ import annotations

import bisect
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import context as C
from stockpulse.operators import parsing as P
from stockpulse.operators import quality as Q
from stockpulse.streaming import stores

ID = ["topic", "partition", "offset"]


@pytest.fixture(scope="module")
def arrivals(spark, odd_dir, tmp_path_factory):
    """The odd messages in two files dealt by hash, so that many arrive after newer ones; the
    second also repeats some messages of the first."""
    messages = spark.read.parquet(f"{odd_dir}/broker_messages.parquet")
    turn = F.pmod(F.hash("partition", "offset"), F.lit(10))
    folder = tmp_path_factory.mktemp("arrivals")
    for name, part in (("first", messages.where(turn < 5)), ("second", messages.where(turn >= 4))):
        part.coalesce(1).write.parquet(str(folder / name))
    return folder, messages


def arrive(folder, watched, name, number):
    watched.mkdir(exist_ok=True)
    source = next((folder / name).glob("*.parquet"))
    (watched / f"broker_messages_{number}.parquet").write_bytes(source.read_bytes())


def plain_context(messages):
    """A loop over all messages: the latest movement and price up to each sale."""
    stock, prices = defaultdict(list), defaultdict(list)
    for r in P.normalize_movements(messages).collect():
        if r.current_stock is not None and r.update_timestamp and None not in (r.store_id, r.product_id):
            stock[r.store_id, r.product_id].append((r.update_timestamp, r.inventory_id, r.partition, r.offset, r.current_stock))
    for r in P.announced_prices(messages).collect():
        prices[r.product_id].append((r.change_timestamp, r.price_change_id or "", r.partition, r.offset, r.new_price))
    for rows in (*stock.values(), *prices.values()):
        rows.sort()

    def latest(rows, time):
        at = bisect.bisect_right(rows, time, key=lambda r: r[0])
        return (rows[at - 1][4], rows[at - 1][0]) if at else (None, None)

    return sorted((r.partition, r.offset, r.sale_id, *latest(stock[r.store_id, r.product_id], r.sale_timestamp),
                   *latest(prices[r.product_id], r.sale_timestamp))
                  for r in P.normalize_sales(messages).collect() if r.sale_timestamp)


def test_sales_in_context_equal_a_plain_loop(spark, arrivals, tmp_path):
    folder, messages = arrivals
    expected = plain_context(messages)
    for order in (("first", "second"), ("second", "first")):
        watched, root = tmp_path / f"in-{order[0]}", str(tmp_path / f"run-{order[0]}")
        for number, name in enumerate(order):
            arrive(folder, watched, name, number)
            found = stores.sale_context_stream(spark, str(watched), root)
        assert sorted((r.partition, r.offset, r.sale_id, r.stock_level, r.stock_time, r.announced_price, r.price_time)
                      for r in found.collect()) == expected


def test_context_of_odd_sales_reads_events_few_times(spark, tmp_path):
    """Sales without a store or product, a repeated sale id, events at one time, and a product that
    nothing else is known of. Each lookup reads the events twice, and the sales are read once."""
    rows = [(0, "SALE", "a", "S1", "P1", 10, 1), (1, "SALE", "a", "S1", "P1", 90_000, 2),
            (2, "SALE", "b", None, "P1", 90_000, 3), (3, "SALE", None, "S1", None, 90_000, 4),
            (4, "SALE", "c", "S1", "P2", 90_000, 5), (5, "STOCK", "m", "S1", "P1", 20, 7),
            (6, "STOCK", "n", "S1", "P1", 20, 8), (7, "STOCK", "o", None, "P1", 20, 9),
            (8, "PRICE", None, None, "P1", 10, None), (9, "PRICE", "p", None, "P1", 90_001, None)]
    events = spark.createDataFrame(rows, "offset bigint, kind string, event_id string, store_id string, "
                                         "product_id string, second bigint, quantity int")
    events.select(F.lit(0).alias("partition"), "*", F.timestamp_seconds("second").alias("event_time"),
                  F.when(F.col("kind") == "PRICE", F.col("offset").cast("double")).alias("unit_price")
                  ).write.parquet(str(tmp_path / "events"))
    events = spark.read.parquet(str(tmp_path / "events"))
    found = C.sales_in_context(events.where("kind = 'SALE'").select(*C.EVENT_COLUMNS), events)
    assert sorted((r.offset, r.stock_level, r.announced_price) for r in found.collect()) == [
        (0, None, 8.0), (1, 8, 8.0), (2, None, 8.0), (3, None, None), (4, None, None)]
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 5


def test_only_sales_that_a_batch_can_change_are_read_again(spark):
    schema = "id int, kind string, product_id string, event_time int"
    changes = spark.createDataFrame([(0, "STOCK", "P1", 50), (0, "PRICE", "P1", 60), (0, "SALE", "P1", 10),
                                     (0, "SALE", "P2", 10), (0, "STOCK", None, 10)], schema)
    earlier = spark.createDataFrame([(1, "SALE", "P1", 49), (2, "SALE", "P1", 50), (3, "STOCK", "P1", 1),
                                     (4, "SALE", "P2", 90), (5, "PRICE", "P2", 1), (6, "SALE", None, 90),
                                     (7, "PRICE", "P3", 90)], schema)
    assert sorted(r.id for r in C.related_events(earlier, changes).collect()) == [2, 3, 5]


def test_raw_events_are_stored_once_by_date(spark, arrivals, tmp_path):
    folder, messages = arrivals
    watched, root = tmp_path / "in", str(tmp_path / "run")
    for number, name in enumerate(("first", "second")):
        arrive(folder, watched, name, number)
        found = stores.raw_event_store(spark, str(watched), root)
    columns = [c for c in stores.EVENT_COLUMNS if c not in ("processing_batch", "processed_at", "event_date")]
    expected = P.raw_events(messages).select(*columns)
    assert Counter(found.select(*columns).collect()) == Counter(expected.collect())
    assert {r[0] for r in found.select("processing_batch").distinct().collect()} == {"batch_0", "batch_1"}
    # Reports on the store equal those on all messages, and read the dates that they need.
    stored = stores.stored_sales(spark, root, "2026-03-31 12:30:00")
    sums = ("total_revenue", "avg_quantity", "avg_unit_price")
    reports = [Q.quality_report(rows, "2026-03-31 12:30:00").drop(*sums).collect()
               for rows in (stored, P.normalize_sales(messages))]
    assert reports[0] == reports[1]
    assert re.search(r"PartitionFilters: \[[^]]*event_date", stored._jdf.queryExecution().toString())
