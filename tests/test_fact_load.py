"""The sales fact load and the failover job: messages in any order, repeated runs, rejected sales."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from stockpulse.operators import alerts as A
from stockpulse.operators import parsing as P
from stockpulse.operators.fact_load import load_sales_fact
from stockpulse.plans import jobs
from stockpulse.sources.warehouse import Warehouse


def plain_load(sales, stores, products):
    """One dictionary entry per sale, from a loop over the messages in order of arrival."""
    keys = {r.store_id: r.store_key for r in sorted(stores.collect(), key=lambda r: r.store_key, reverse=True)}
    items = {r.sku: r for r in sorted(products.collect(), key=lambda r: r.product_key, reverse=True)}
    fact = {}
    for r in sorted(sales.collect(), key=lambda r: (r.broker_timestamp, r.partition, r.offset)):
        if r.sale_id in fact or r.store_id not in keys or r.product_id not in items or not r.sale_timestamp:
            continue
        if None in (r.quantity, r.unit_price, r.total_amount) or r.quantity <= 0 or r.unit_price <= 0:
            continue
        price, total = Decimal(repr(r.unit_price)), Decimal(repr(r.total_amount))
        if abs(total - r.quantity * price) > Decimal("0.01"):
            continue
        cost = r.quantity * items[r.product_id].unit_cost
        fact[r.sale_id] = (r.sale_id, r.sale_timestamp.date(), items[r.product_id].product_key, keys[r.store_id],
                           r.quantity, total.quantize(Decimal("0.01"), "ROUND_HALF_UP"), cost, r.customer_id or "")
    return Counter(fact.values())


def test_fact_is_the_same_for_any_order_of_loads(spark, odd_dir, scratch):
    w = Warehouse(spark, odd_dir)
    sales = P.sale_messages(w.messages).persist()
    expected = plain_load(sales, w.stores, w.products)
    late = F.pmod(F.hash("sale_id", "offset"), F.lit(2)) == 0
    for name, parts in (("a", [late, ~late, late]), ("b", [~late, late])):
        for part in parts:
            fact = load_sales_fact(sales.where(F.coalesce(part, F.lit(True))), w.stores, w.products, f"{scratch}/{name}")
        columns = ["sale_id", "date_key", "product_key", "store_key", "quantity", "revenue", "cost", "customer_id"]
        assert Counter(map(tuple, fact.select(columns).collect())) == expected
        rejected = spark.read.parquet(f"{scratch}/{name}/rejected")
        assert rejected.count() == rejected.select(*P.MESSAGE_ID).distinct().count() > 0
        assert rejected.where("reason is null").count() == 0


def test_failover_stores_each_alert_once(spark, odd_dir, scratch):
    messages = Warehouse(spark, odd_dir).messages
    expected = A.unified_alerts(P.normalize_sales(messages), P.normalize_movements(messages)).count()
    for _ in range(2):
        found = jobs.sink_failover_write(spark, odd_dir, out=scratch)
        stored = {r.table_name: r.stored_rows for r in found.collect()}
        assert stored["alerts"] == expected and stored["raw_sales"] == P.normalize_sales(messages).count()
        assert stored["sales_window_metrics"] > 0


def test_restock_alerts_are_published_by_store(spark, odd_dir, scratch):
    movements = P.normalize_movements(Warehouse(spark, odd_dir).messages)
    alerts = {(r.store_id, r.product_id): r for r in A.restock_alerts(movements).collect()}
    found = jobs.restock_alert_publish(spark, odd_dir, out=scratch).collect()
    assert len(found) == len(alerts) > 0
    ids = {r.inventory_id: (r.store_id, r.product_id, r.current_stock) for r in movements.collect()}
    for r in found:
        value, alert = json.loads(r.value), alerts[r.message_key, r.product_id]
        assert r.topic == "restock-alerts" and value["severity"] == alert.severity and value["reorder_point"] == 10
        assert value["timestamp"] == alert.last_update.isoformat(timespec="microseconds")
        assert ids[value["alert_id"]] == (value["store_id"], value["product_id"], value["current_quantity"])
        assert set(value) == {"alert_id", "store_id", "product_id", "current_quantity", "reorder_point", "supplier",
                              "alert_type", "severity", "timestamp", "event_type", "event_version"}
    assert dict(spark.read.parquet(scratch).dtypes)["value"] == "binary"
