"""Alerts, per-key sequences, restocking and price updates.

Every alert uses one record shape: ``alert_id, alert_type, alert_severity,
store_id, product_id, current_value, threshold_value, alert_message,
alert_timestamp``; the id and time are those of the triggering event. Inputs
keep ``topic, partition, offset`` so each alert traces back to its message.

Per-key orderings use the event time, then the event id, then the message
position, so results never depend on arrival order. Frames over a key's
sequence go through ``operators.sequence`` and stay parallel for busy keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.common import (DEFAULT_AS_OF, as_timestamp, money_text)
from stockpulse.operators import sequence
from stockpulse.operators.parsing import RESTOCK_TOPIC

KEYS = ["store_id", "product_id"]
ALERT_COLS = ["alert_id", "alert_type", "alert_severity", "store_id", "product_id",
              "current_value", "threshold_value", "alert_message", "alert_timestamp"]
MSG_COLS = ["topic", "partition", "offset"]


def sales_anomaly_scores(sales: DataFrame, preceding: int = 10, z: float = 3.0,
                         bucket_seconds: int = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Score each sale against the mean and sample spread of its key's current
    and ``preceding`` earlier amounts; flag scores above ``z``.

    With the current row inside its own frame the score of n values cannot
    exceed (n - 1) / sqrt(n), about 3.015 for 11 rows.
    """
    dated = sales.where(F.col("sale_timestamp").isNotNull())
    order = ["sale_timestamp", "sale_id", "partition", "offset"]

    def compute(w):
        frame = w.rowsBetween(-preceding, 0)
        return {"moving_avg": F.avg("total_amount").over(frame),
                "std_dev": F.stddev_samp("total_amount").over(frame)}

    scored = sequence.framed(dated, KEYS, order, "sale_timestamp", preceding, compute,
                             bucket_seconds)
    amount, std = F.col("total_amount"), F.col("std_dev")
    score = F.when(std.isNull() | amount.isNull(), F.lit(0.0)).otherwise(
        F.abs(amount - F.col("moving_avg")) / F.greatest(std, F.lit(0.001)))
    return (scored.withColumn("anomaly_score", score)
            .withColumn("is_anomaly", F.col("anomaly_score") > z))


def sales_spike_alerts(scored: DataFrame) -> DataFrame:
    """Anomalous sales (spikes and dips) as SALES_SPIKE alerts."""
    a = scored.where(F.col("is_anomaly"))
    msg = F.concat(F.lit("Sales anomaly detected: $"), money_text("total_amount"),
                   F.lit(" vs expected $"), money_text("moving_avg"))
    return a.select(*MSG_COLS, F.col("sale_id").alias("alert_id"),
                    F.lit("SALES_SPIKE").alias("alert_type"), F.lit("HIGH").alias("alert_severity"),
                    *KEYS, F.col("total_amount").alias("current_value"),
                    F.col("moving_avg").alias("threshold_value"), msg.alias("alert_message"),
                    F.col("sale_timestamp").alias("alert_timestamp"))


def high_value_alerts(sales: DataFrame, limit: float = 1000) -> DataFrame:
    """Sales whose total exceeds ``limit`` (strictly) as HIGH_VALUE_SALE alerts."""
    a = sales.where(F.col("total_amount") > F.lit(limit))
    msg = F.concat(F.lit("High value sale detected: $"), money_text("total_amount"))
    return a.select(*MSG_COLS, F.col("sale_id").alias("alert_id"),
                    F.lit("HIGH_VALUE_SALE").alias("alert_type"),
                    F.lit("HIGH").alias("alert_severity"), *KEYS,
                    F.col("total_amount").cast("double").alias("current_value"),
                    F.lit(float(limit)).alias("threshold_value"), msg.alias("alert_message"),
                    F.col("sale_timestamp").alias("alert_timestamp"))


def _stock_message(type_col, stock_col, reorder_col):
    return F.concat(F.lit("Inventory alert: "), type_col, F.lit(" - Current stock: "),
                    F.coalesce(stock_col.cast("string"), F.lit("null")),
                    F.lit(", Reorder point: "),
                    F.coalesce(reorder_col.cast("string"), F.lit("null")))


def stock_level_changes(levels: DataFrame,
                        bucket_seconds: int = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Snapshots with the previous level of their key, the change and its rate."""
    dated = levels.where(F.col("update_timestamp").isNotNull() & F.col("current_stock").isNotNull())
    order = ["update_timestamp", "inventory_id", "partition", "offset"]

    def compute(w):
        return {"prev_stock": F.lag("current_stock", 1).over(w)}

    df = sequence.framed(dated, KEYS, order, "update_timestamp", 1, compute, bucket_seconds)
    change = F.col("current_stock") - F.col("prev_stock")
    rate = F.when(F.col("prev_stock") > 0,
                  change.cast("double") / F.col("prev_stock") * 100).otherwise(F.lit(0.0))
    return df.withColumn("stock_change", change).withColumn("stock_change_rate", rate)


def stock_level_alerts(levels: DataFrame, drop_pct: float = 50,
                       bucket_seconds: int = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Out-of-stock, low, rapid-depletion and overstock alerts on snapshots.

    The first matching rule wins; a NULL operand fails its rule; rows matching
    no rule are dropped.
    """
    df = stock_level_changes(levels, bucket_seconds)
    s = F.col("current_stock")
    kind = (F.when(s <= 0, F.array(F.lit("CRITICAL_OUT_OF_STOCK"), F.lit("CRITICAL")))
            .when(s <= F.col("reorder_point"), F.array(F.lit("LOW_STOCK_ALERT"), F.lit("HIGH")))
            .when(F.col("stock_change_rate") < -drop_pct,
                  F.array(F.lit("RAPID_DEPLETION"), F.lit("MEDIUM")))
            .when(s > F.col("maximum_stock"), F.array(F.lit("OVERSTOCKED"), F.lit("LOW"))))
    df = df.withColumn("_k", kind).where(F.col("_k").isNotNull())
    t = F.col("_k")[0]
    return df.select(*MSG_COLS, F.col("inventory_id").alias("alert_id"),
                     t.alias("alert_type"), F.col("_k")[1].alias("alert_severity"), *KEYS,
                     s.alias("current_value"), F.col("reorder_point").alias("threshold_value"),
                     "prev_stock", "stock_change", "stock_change_rate",
                     _stock_message(t, s, F.col("reorder_point")).alias("alert_message"),
                     F.col("update_timestamp").alias("alert_timestamp"))


def stock_threshold_alerts(movements: DataFrame, low: int = 10, high: int = 200) -> DataFrame:
    """Stateless alerts on movement levels: out of stock, low, overstocked."""
    df = movements.where(F.col("current_stock").isNotNull())
    s = F.col("current_stock")
    kind = (F.when(s <= 0, F.array(F.lit("CRITICAL_OUT_OF_STOCK"), F.lit("CRITICAL")))
            .when(s <= low, F.array(F.lit("LOW_STOCK_ALERT"), F.lit("HIGH")))
            .when(s > high, F.array(F.lit("OVERSTOCKED"), F.lit("LOW"))))
    df = df.withColumn("_k", kind).where(F.col("_k").isNotNull())
    t = F.col("_k")[0]
    return df.select(*MSG_COLS, F.col("inventory_id").alias("alert_id"), t.alias("alert_type"),
                     F.col("_k")[1].alias("alert_severity"), *KEYS,
                     s.cast("double").alias("current_value"),
                     F.lit(float(low)).alias("threshold_value"),
                     _stock_message(t, s, F.lit(low)).alias("alert_message"),
                     F.col("update_timestamp").alias("alert_timestamp"))


def unified_alerts(sales: DataFrame, movements: DataFrame, limit: float = 1000,
                   low: int = 10, high: int = 200) -> DataFrame:
    """High-value sale alerts and stock threshold alerts in one feed, duplicates kept."""
    return high_value_alerts(sales, limit).unionByName(
        stock_threshold_alerts(movements, low, high))


def restock_alerts(movements: DataFrame, as_of=DEFAULT_AS_OF, low: int = 10,
                   high_at: int = 5, delivery_days: int = 2) -> DataFrame:
    """Store-product pairs whose latest movement level is at most ``low``."""
    return _low_stock(movements, as_of, low, high_at, delivery_days).drop("inventory_id")


def restock_messages(movements: DataFrame, as_of=DEFAULT_AS_OF, low: int = 10) -> DataFrame:
    """Restock alerts as versioned JSON messages keyed by store, so that a store's alerts stay
    together; NULL fields are written as JSON null."""
    alerts = _low_stock(movements, as_of, low)
    value = F.struct(
        F.col("inventory_id").alias("alert_id"), *KEYS, "current_quantity", F.lit(low).alias("reorder_point"),
        "supplier", "alert_type", "severity",
        F.date_format("last_update", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.lit("restock_alert").alias("event_type"), F.lit("1.0").alias("event_version"))
    return alerts.select(F.lit(RESTOCK_TOPIC).alias("topic"), F.col("store_id").alias("message_key"), "product_id",
                         F.to_json(value, {"ignoreNullFields": "false"}).alias("value"))


def _low_stock(movements: DataFrame, as_of, low: int, high_at: int = 5, delivery_days: int = 2) -> DataFrame:
    t = as_timestamp(as_of)
    df = movements.where(F.col("current_stock").isNotNull()
                         & (F.col("update_timestamp") <= t))
    latest = df.groupBy(*KEYS).agg(F.max_by(
        F.struct("current_stock", "update_timestamp", "inventory_id"),
        F.struct("update_timestamp", "inventory_id", "offset")).alias("l"))
    q = F.col("l.current_stock")
    return (latest.where(q <= low)
            .select(*KEYS, q.alias("current_quantity"), F.lit("low_stock").alias("alert_type"),
                    F.when(q <= high_at, "high").otherwise("medium").alias("severity"),
                    F.lit("Auto-Restock System").alias("supplier"),
                    (t + F.expr(f"INTERVAL {delivery_days} DAYS")).alias("expected_delivery"),
                    F.col("l.update_timestamp").alias("last_update"), "l.inventory_id"))


def apply_price_changes(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Apply each product's latest price change to its catalog price."""
    latest = changes.groupBy("product_id").agg(F.max_by(
        F.col("change_pct"),
        F.struct("change_timestamp", "price_change_id", "offset")).alias("pct"))
    df = latest.join(products.select("sku", "unit_price"), latest.product_id == products.sku)
    pct = F.round(F.col("pct"), 2).cast("decimal(7,2)")
    old = F.col("unit_price")
    new = F.round(old * (F.lit(1) + pct / F.lit(100)), 2).cast("decimal(10,2)")
    out = df.select("sku", old.alias("old_price"), pct.alias("change_pct"), new.alias("new_price"))
    return out.where(F.col("new_price") != F.col("old_price"))


def ledger_events(movements: DataFrame, sales: DataFrame) -> DataFrame:
    """Movements and sales as signed stock changes in one event table.

    Movements apply their ``quantity_change`` (and carry ``previous_quantity``
    for the opening level); a sale is a movement of ``-quantity``. Rows without
    a time, change or quantity are left out.
    """
    moves = movements.where(F.col("event_time").isNotNull()
                            & F.col("quantity_change").isNotNull()).select(
        *MSG_COLS, F.col("inventory_id").alias("event_id"), *KEYS, "event_time",
        F.col("quantity_change").alias("change"), "previous_quantity")
    sold = sales.where(F.col("sale_timestamp").isNotNull()
                       & F.col("quantity").isNotNull()).select(
        *MSG_COLS, F.col("sale_id").alias("event_id"), *KEYS,
        F.col("sale_timestamp").alias("event_time"), (-F.col("quantity")).alias("change"),
        F.lit(None).cast("int").alias("previous_quantity"))
    return moves.unionByName(sold)


def stock_ledger(movements: DataFrame, sales: DataFrame,
                 bucket_seconds: int = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Running, never-negative stock level per (store, product).

    The opening level is the ``previous_quantity`` of the key's first row when
    that row is a movement, else 0; each row then applies
    ``level = max(0, level + change)`` in event order.
    """
    events = ledger_events(movements, sales)
    order = ["event_time", "event_id", "topic", "partition", "offset"]
    out = sequence.clamped_running_level(events, KEYS, order, "event_time", "change",
                                         "previous_quantity", "level", bucket_seconds)
    return out.select("event_id", *KEYS, "event_time", F.col("change").cast("int"), "level")
