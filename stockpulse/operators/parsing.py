"""Parsing, routing and validation of broker messages.

Every function takes the message envelope (``key, value, topic, partition,
offset, timestamp, timestampType``) as a batch or streaming DataFrame. The
payload is parsed once per message into a variant; fields are read by exact
name with their JSON type checked (see ``functions.jsonfields``).

Each function makes one projection that reads the typed fields and a keep flag
(is the payload an object, does it carry the required id). Redelivered copies
share (topic, partition, offset) and are removed on these narrow typed rows,
not on raw payloads, and the keep flag is applied after that de-duplication:
a filter on an aggregate's result stays above the aggregate, so the optimizer
cannot copy the JSON parse into a filter below the projection, and every
payload is parsed exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import jsonfields as J

SALES_TOPIC = "sales-transactions"
INVENTORY_TOPIC = "inventory-updates"
RESTOCK_TOPIC = "restock-alerts"
PRICE_TOPIC = "price-changes"
CUSTOMER_TOPIC = "customer-events"
MAIN_TOPICS = (SALES_TOPIC, INVENTORY_TOPIC)

MESSAGE_ID = ["topic", "partition", "offset"]

# Keys a producer-form message must carry, per topic.
SALE_REQUIRED = ("transaction_id", "store_id", "product_id", "quantity",
                 "unit_price", "total_amount", "timestamp")
MOVEMENT_REQUIRED = ("inventory_id", "store_id", "product_id", "quantity_change",
                     "new_quantity", "reason", "timestamp")

# Stock movement reasons a producer may send.
MOVEMENT_REASONS = ("sale", "receipt", "adjustment", "damage", "theft", "return")

_V = "_payload"
_TEXT = "_text"
_KEEP = "_keep"


def dedupe_messages(df: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset).

    A stream passes through: its copies are left out where its messages are stored
    (``PipelineRun.append_messages``), so that no message is lost for being late.
    """
    return df if df.isStreaming else df.dropDuplicates(MESSAGE_ID)


def with_payload(messages: DataFrame, topics) -> DataFrame:
    """Messages of the given topics with the payload text and parsed variant."""
    topics = [topics] if isinstance(topics, str) else list(topics)
    text = J.payload_text(F.col("value"))
    return (messages
            .where(F.col("topic").isin(*topics))
            .withColumn(_TEXT, text)
            .withColumn(_V, J.parse_payload(F.col(_TEXT))))


def json_objects(messages: DataFrame, topics) -> DataFrame:
    """Messages of the given topics whose payload is a JSON object."""
    df = with_payload(messages, topics)
    return df.where(J.is_json_object(F.col(_TEXT), F.col(_V)))


def _v() -> Column:
    return F.col(_V)


def _envelope_cols() -> list[Column]:
    return [F.col("topic"), F.col("partition"), F.col("offset")]


def _broker_time() -> Column:
    return F.col("timestamp").alias("broker_timestamp")


def select_objects(messages: DataFrame, topics, columns: list[Column],
                   keep: Column | None = None, objects_only: bool = True,
                   recent: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per distinct message of ``topics``: ``columns`` computed from the
    parsed payload, keeping rows whose payload is an object (when
    ``objects_only``) and where ``keep`` holds.

    ``recent`` tests a payload before copies are removed, so that a report on the last
    hour does not shuffle every message ever stored. Copies have equal payloads, so the
    result is the same. The test takes the payload as a lambda's argument: an older
    message is then parsed once, however often the test reads from it."""
    df = with_payload(messages, topics)
    if recent is not None:
        df = df.where(F.exists(F.array(_v()), recent))
    cond = J.is_json_object(F.col(_TEXT), _v()) if objects_only else F.lit(True)
    if keep is not None:
        cond = cond & keep
    out = df.select(*columns, F.coalesce(cond, F.lit(False)).alias(_KEEP))
    return dedupe_messages(out).where(F.col(_KEEP)).drop(_KEEP)


def _sale_fields(id_field: str, time_field: str) -> list[Column]:
    v = _v()
    return [J.text(v, id_field).alias("sale_id"),
            J.text(v, "store_id").alias("store_id"),
            J.text(v, "product_id").alias("product_id"),
            J.text(v, "customer_id").alias("customer_id"),
            J.whole(v, "quantity").alias("quantity"),
            J.number(v, "unit_price").alias("unit_price"),
            J.number(v, "total_amount").alias("total_amount"),
            J.timestamp(v, time_field).alias("sale_timestamp"),
            J.text(v, "payment_method").alias("payment_method")]


def _not_before(since: Column | None, time_field: str) -> Callable[[Column], Column] | None:
    """A test for payloads whose event time is ``since`` or later; none without ``since``."""
    return None if since is None else lambda payload: J.timestamp(payload, time_field) >= since


def normalize_sales(messages: DataFrame, since: Column | None = None) -> DataFrame:
    """Producer-form sales as typed rows named ``sale_id`` and ``sale_timestamp``.

    Input rows are sales-topic JSON objects with a non-null ``transaction_id``.
    Text comes only from JSON strings, ``quantity`` only from whole numbers and
    the amounts from any number; anything else is NULL. Text is kept as sent.
    With ``since``, only sales made then or later.
    """
    v = _v()
    cols = [*_envelope_cols(), *_sale_fields("transaction_id", "timestamp"),
            J.text(v, "store_region").alias("store_region"),
            J.text(v, "product_category").alias("product_category"), _broker_time()]
    return select_objects(messages, SALES_TOPIC, cols, J.is_present(v, "transaction_id"),
                          recent=_not_before(since, "timestamp"))


def normalize_movements(messages: DataFrame, since: Column | None = None) -> DataFrame:
    """Inventory-topic objects with a non-null ``inventory_id`` as movement rows.

    ``current_stock`` is the message's ``new_quantity`` and ``update_timestamp``
    its ``timestamp``. Snapshot and compact messages appear with the movement
    fields they lack as NULL. With ``since``, only movements made then or later.
    """
    v = _v()
    cols = [*_envelope_cols(),
            J.text(v, "inventory_id").alias("inventory_id"),
            J.text(v, "store_id").alias("store_id"),
            J.text(v, "product_id").alias("product_id"),
            J.whole(v, "quantity_change").alias("quantity_change"),
            J.whole(v, "new_quantity").alias("current_stock"),
            J.whole(v, "previous_quantity").alias("previous_quantity"),
            J.text(v, "reason").alias("reason"),
            J.timestamp(v, "timestamp").alias("update_timestamp"),
            _broker_time()]
    return select_objects(messages, INVENTORY_TOPIC, cols, J.is_present(v, "inventory_id"),
                          recent=_not_before(since, "timestamp"))


def _snapshot_sale_cols() -> list[Column]:
    return [*_envelope_cols(), *_sale_fields("sale_id", "sale_timestamp"),
            J.text(_v(), "promotion_id").alias("promotion_id"), _broker_time()]


def parse_sale_snapshots(messages: DataFrame) -> DataFrame:
    """Sales-topic objects read with the snapshot schema; rows need a ``sale_id``."""
    return select_objects(messages, SALES_TOPIC, _snapshot_sale_cols(),
                          J.is_present(_v(), "sale_id"))


def snapshot_sales(messages: DataFrame) -> DataFrame:
    """Snapshot-form sales only: a ``sale_id`` and a ``sale_timestamp`` key."""
    v = _v()
    return select_objects(messages, SALES_TOPIC, _snapshot_sale_cols(),
                          J.is_present(v, "sale_id") & J.has_key(v, "sale_timestamp"))


def _stock_snapshot_cols() -> list[Column]:
    v = _v()
    return [*_envelope_cols(),
            J.text(v, "inventory_id").alias("inventory_id"),
            J.text(v, "store_id").alias("store_id"),
            J.text(v, "product_id").alias("product_id"),
            J.whole(v, "current_stock").alias("current_stock"),
            J.whole(v, "minimum_stock").alias("minimum_stock"),
            J.whole(v, "maximum_stock").alias("maximum_stock"),
            J.whole(v, "reorder_point").alias("reorder_point"),
            J.timestamp(v, "last_restock_date").alias("last_restock_date"),
            J.timestamp(v, "next_restock_date").alias("next_restock_date"),
            J.timestamp(v, "update_timestamp").alias("update_timestamp"),
            _broker_time()]


def parse_stock_snapshots(messages: DataFrame) -> DataFrame:
    """Inventory-topic objects read with the stock-level snapshot schema."""
    return select_objects(messages, INVENTORY_TOPIC, _stock_snapshot_cols(),
                          J.is_present(_v(), "inventory_id"))


def stock_snapshots(messages: DataFrame, since: Column | None = None) -> DataFrame:
    """Level snapshots only: an ``inventory_id`` and an ``update_timestamp`` key. With ``since``,
    only snapshots taken then or later."""
    v = _v()
    return select_objects(messages, INVENTORY_TOPIC, _stock_snapshot_cols(),
                          J.is_present(v, "inventory_id") & J.has_key(v, "update_timestamp"),
                          recent=_not_before(since, "update_timestamp"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Main-topic messages that are not a JSON object, with the raw value and a reason.

    Together with ``json_objects`` they partition the main-topic messages.
    """
    text = F.col(_TEXT)
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(F.length(F.trim(text)) == 0, F.lit("empty value"))
              .when(_v().isNull(), F.lit("invalid JSON"))
              .otherwise(F.lit("JSON value is not an object")))
    cols = [*_envelope_cols(), text.alias("raw_value"), reason.alias("parse_error"),
            _broker_time()]
    not_object = ~F.coalesce(J.is_json_object(text, _v()), F.lit(False))
    found = select_objects(messages, MAIN_TOPICS, cols, not_object, objects_only=False)
    # A stream keeps the broker time, by which its messages are stored.
    return found if found.isStreaming else found.drop("broker_timestamp")


def required_field_filter(messages: DataFrame) -> DataFrame:
    """Main-topic objects naming every required key of their topic (values unchecked)."""
    v = _v()
    sales_ok = F.lit(True)
    for k in SALE_REQUIRED:
        sales_ok = sales_ok & J.has_key(v, k)
    moves_ok = F.lit(True)
    for k in MOVEMENT_REQUIRED:
        moves_ok = moves_ok & J.has_key(v, k)
    ok = (F.when(F.col("topic") == SALES_TOPIC, sales_ok)
          .when(F.col("topic") == INVENTORY_TOPIC, moves_ok)
          .otherwise(F.lit(False)))
    return select_objects(messages, MAIN_TOPICS,
                          [*_envelope_cols(), F.col(_TEXT).alias("value")], ok)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failing check, NULL when all pass."""
    return F.coalesce(*[F.when(failed, F.lit(msg)) for failed, msg in checks])


def _field_checks(v: Column, spec) -> list[tuple[Column, str]]:
    checks = []
    for name, kind in spec:
        type_ok = {"text": J.is_text, "whole": J.is_whole, "number": J.is_number}[kind](v, name)
        checks.append((~J.has_key(v, name), f"missing_{name}"))
        checks.append((~F.coalesce(type_ok, F.lit(False)), f"type_{name}"))
    return checks


SALE_RULES = (("transaction_id", "text"), ("store_id", "text"), ("product_id", "text"),
              ("quantity", "whole"), ("unit_price", "number"), ("total_amount", "number"),
              ("timestamp", "text"), ("customer_id", "text"), ("payment_method", "text"))

MOVEMENT_RULES = (("inventory_id", "text"), ("store_id", "text"), ("product_id", "text"),
                  ("quantity_change", "whole"), ("new_quantity", "whole"),
                  ("reason", "text"), ("timestamp", "text"))


def validate_sales(messages: DataFrame) -> DataFrame:
    """Check each sales-topic object against the sale rules; first failure wins."""
    v = _v()
    q = J.try_whole_long(v, "quantity")
    p = J.number(v, "unit_price")
    t = J.number(v, "total_amount")
    exact_price = J.decimal(v, "unit_price", "decimal(16,6)")
    exact_total = J.decimal(v, "total_amount", "decimal(16,6)")
    checks = _field_checks(v, SALE_RULES) + [
        (q <= 0, "bad_quantity"),
        (p <= 0, "bad_unit_price"),
        # Cents are compared exactly; amounts too large for that, as floating point.
        (F.coalesce(F.abs(exact_total - q * exact_price) > F.lit("0.01").cast("decimal(3,2)"),
                    F.abs(t - q * p) > 0.01), "total_mismatch"),
    ]
    err = _first_failure(checks)
    cols = [*_envelope_cols(), err.isNull().alias("is_valid"), err.alias("error")]
    return select_objects(messages, SALES_TOPIC, cols)


def validate_movements(messages: DataFrame) -> DataFrame:
    """Check each inventory-topic object against the movement rules.

    An unusual reason only warns: ``unusual_reason`` is set on valid rows whose
    reason is not one of the known movement reasons.
    """
    v = _v()
    checks = _field_checks(v, MOVEMENT_RULES) + [
        (J.try_whole_long(v, "new_quantity") < 0, "bad_new_quantity"),
    ]
    err = _first_failure(checks)
    reason = J.text(v, "reason")
    unusual = err.isNull() & ~F.coalesce(reason.isin(*MOVEMENT_REASONS), F.lit(False))
    cols = [*_envelope_cols(), err.isNull().alias("is_valid"), err.alias("error"),
            unusual.alias("unusual_reason")]
    return select_objects(messages, INVENTORY_TOPIC, cols)


def topic_replay(messages: DataFrame) -> DataFrame:
    """Compact-form fields of every main-topic object, as text, with broker metadata."""
    v, text = _v(), F.col(_TEXT)
    is_sales = F.col("topic") == SALES_TOPIC

    def as_text(name):
        return J.literal_text(text, v, name)

    cols = [*_envelope_cols(), _broker_time(),
            J.payload_text(F.col("key")).alias("message_key"),
            F.when(is_sales, as_text("sale_id"))
            .otherwise(as_text("inventory_id")).alias("sale_or_inventory_id"),
            as_text("product_id").alias("product_id"),
            as_text("store_id").alias("store_id"),
            as_text("quantity").alias("quantity"),
            F.when(is_sales, as_text("price")).alias("price"),
            as_text("timestamp").alias("event_time")]
    return select_objects(messages, MAIN_TOPICS, cols)


def compact_sale_facts(messages: DataFrame) -> DataFrame:
    """Compact-form sales (a ``sale_id`` and a ``price`` key) as sales fact rows.

    Compact messages carry one price and no customer: revenue and profit are
    the price, cost is 0, the customer is '' and payment is 'cash'. A price that
    the fact table cannot hold leaves revenue and profit NULL.
    """
    v = _v()
    price = F.round(J.decimal(v, "price"), 2).try_cast("decimal(10,2)")
    ts = J.timestamp(v, "timestamp")
    cols = [*_envelope_cols(),
            J.text(v, "sale_id").alias("sale_id"),
            F.to_date(ts).alias("date_key"),
            J.text(v, "product_id").alias("product_key"),
            J.text(v, "store_id").alias("store_key"),
            J.whole(v, "quantity").alias("quantity"),
            price.alias("revenue"),
            F.lit(0).cast("decimal(10,2)").alias("cost"),
            price.alias("profit"),
            ts.alias("transaction_time"),
            F.lit("").alias("customer_id"),
            F.lit("cash").alias("payment_method"),
            _broker_time()]
    return select_objects(messages, SALES_TOPIC, cols,
                          J.is_present(v, "sale_id") & J.has_key(v, "price"))


def compact_stock_facts(messages: DataFrame, reorder_point: int = 10,
                        safety_stock: int = 5) -> DataFrame:
    """Compact-form stock messages (an ``inventory_id`` and a ``quantity`` key)
    as stock fact rows with constant thresholds."""
    v = _v()
    ts = J.timestamp(v, "timestamp")
    cols = [*_envelope_cols(),
            J.text(v, "inventory_id").alias("inventory_id"),
            F.to_date(ts).alias("date_key"),
            J.text(v, "product_id").alias("product_key"),
            J.text(v, "store_id").alias("store_key"),
            J.whole(v, "quantity").alias("quantity_on_hand"),
            F.lit(reorder_point).alias("reorder_point"),
            F.lit(safety_stock).alias("safety_stock"),
            ts.alias("last_updated"),
            _broker_time()]
    return select_objects(messages, INVENTORY_TOPIC, cols,
                          J.is_present(v, "inventory_id") & J.has_key(v, "quantity"))


def price_changes(messages: DataFrame) -> DataFrame:
    """Price-change objects with a text product id, a numeric percent and a time."""
    v = _v()
    pid, pct, ts = J.text(v, "product_id"), J.decimal(v, "change_pct"), J.timestamp(v, "timestamp")
    cols = [*_envelope_cols(),
            J.text(v, "price_change_id").alias("price_change_id"),
            pid.alias("product_id"), pct.alias("change_pct"), ts.alias("change_timestamp"),
            _broker_time()]
    return select_objects(messages, PRICE_TOPIC, cols,
                          pid.isNotNull() & pct.isNotNull() & ts.isNotNull())


def sale_messages(messages: DataFrame) -> DataFrame:
    """Sales of the producer form and of the snapshot form as rows of one table."""
    shared = [*MESSAGE_ID, "sale_id", "store_id", "product_id", "customer_id", "quantity", "unit_price",
              "total_amount", "sale_timestamp", "payment_method", "broker_timestamp"]
    return normalize_sales(messages).select(*shared).unionByName(snapshot_sales(messages).select(*shared))


def announced_prices(messages: DataFrame) -> DataFrame:
    """Price-change objects with a text product id, a numeric new price and a time."""
    v = _v()
    pid, price, ts = J.text(v, "product_id"), J.number(v, "new_price"), J.timestamp(v, "timestamp")
    cols = [*_envelope_cols(), J.text(v, "price_change_id").alias("price_change_id"), pid.alias("product_id"),
            price.alias("new_price"), ts.alias("change_timestamp"), _broker_time()]
    return select_objects(messages, PRICE_TOPIC, cols, pid.isNotNull() & price.isNotNull() & ts.isNotNull())


def raw_events(messages: DataFrame) -> DataFrame:
    """Producer-form sales and stock movements as rows of one event table; columns of the
    other kind are NULL."""
    sales = normalize_sales(messages).select(
        *MESSAGE_ID, F.lit("SALES").alias("event_type"), F.col("sale_id").alias("event_id"), "store_id", "product_id",
        "quantity", "unit_price", "total_amount", "customer_id", "payment_method",
        F.col("sale_timestamp").alias("event_timestamp"), "broker_timestamp")
    stock = normalize_movements(messages).select(
        *MESSAGE_ID, F.lit("INVENTORY").alias("event_type"), F.col("inventory_id").alias("event_id"), "store_id",
        "product_id", "quantity_change", F.col("current_stock").alias("new_quantity"), "reason",
        F.col("update_timestamp").alias("event_timestamp"), "broker_timestamp")
    return sales.unionByName(stock, allowMissingColumns=True)


SALE_COLUMNS = ["topic", "partition", "offset", "sale_id", "store_id", "product_id",
                "customer_id", "quantity", "unit_price", "total_amount", "sale_timestamp",
                "payment_method", "store_region", "product_category", "broker_timestamp"]
MOVEMENT_COLUMNS = ["topic", "partition", "offset", "inventory_id", "store_id", "product_id",
                    "quantity_change", "current_stock", "previous_quantity", "reason",
                    "update_timestamp", "broker_timestamp"]
DEAD_LETTER_COLUMNS = ["topic", "partition", "offset", "raw_value", "parse_error"]


def route_main_topics(messages: DataFrame) -> DataFrame:
    """Both main topics parsed in one pass into one wide row per message.

    ``kind`` is SALE (producer-form sale), MOVEMENT (inventory object with an
    id), DEAD (not a JSON object) or NONE (an object of neither form); the
    fields of the other kinds are NULL. ``sales_of``, ``movements_of`` and
    ``dead_letters_of`` select each side, so a stream that needs all three
    reads and parses every message once.
    """
    v, text = _v(), F.col(_TEXT)
    is_obj = F.coalesce(J.is_json_object(text, v), F.lit(False))
    is_sales = F.col("topic") == SALES_TOPIC
    kind = (F.when(~is_obj, F.lit("DEAD"))
            .when(is_sales & J.is_present(v, "transaction_id"), F.lit("SALE"))
            .when(~is_sales & J.is_present(v, "inventory_id"), F.lit("MOVEMENT"))
            .otherwise(F.lit("NONE")))
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(F.length(F.trim(text)) == 0, F.lit("empty value"))
              .when(v.isNull(), F.lit("invalid JSON"))
              .otherwise(F.lit("JSON value is not an object")))
    cols = [*_envelope_cols(), kind.alias("kind"), _broker_time(),
            J.text(v, "transaction_id").alias("sale_id"),
            J.text(v, "store_id").alias("store_id"),
            J.text(v, "product_id").alias("product_id"),
            J.text(v, "customer_id").alias("customer_id"),
            J.whole(v, "quantity").alias("quantity"),
            J.number(v, "unit_price").alias("unit_price"),
            J.number(v, "total_amount").alias("total_amount"),
            J.timestamp(v, "timestamp").alias("event_time"),
            J.text(v, "payment_method").alias("payment_method"),
            J.text(v, "store_region").alias("store_region"),
            J.text(v, "product_category").alias("product_category"),
            J.text(v, "inventory_id").alias("inventory_id"),
            J.whole(v, "quantity_change").alias("quantity_change"),
            J.has_key(v, "quantity_change").alias("has_quantity_change"),
            J.whole(v, "new_quantity").alias("current_stock"),
            J.whole(v, "previous_quantity").alias("previous_quantity"),
            J.text(v, "reason").alias("reason"),
            F.when(~is_obj, text).alias("raw_value"),
            F.when(~is_obj, reason).alias("parse_error")]
    df = with_payload(messages, MAIN_TOPICS).select(*cols)
    return dedupe_messages(df)


def sales_of(routed: DataFrame) -> DataFrame:
    """Producer-form sale rows of a routed message table (as ``normalize_sales``)."""
    return (routed.where(F.col("kind") == "SALE")
            .withColumnRenamed("event_time", "sale_timestamp").select(*SALE_COLUMNS))


def movements_of(routed: DataFrame) -> DataFrame:
    """Movement rows of a routed message table (as ``normalize_movements``)."""
    return (routed.where(F.col("kind") == "MOVEMENT")
            .withColumnRenamed("event_time", "update_timestamp").select(*MOVEMENT_COLUMNS))


def dead_letters_of(routed: DataFrame) -> DataFrame:
    """Dead letters of a routed message table (as ``dead_letters``)."""
    return routed.where(F.col("kind") == "DEAD").select(*DEAD_LETTER_COLUMNS)


def movement_events(messages: DataFrame) -> DataFrame:
    """Stock movements: inventory objects with an ``inventory_id`` and a
    ``quantity_change`` key."""
    v = _v()
    cols = [*_envelope_cols(),
            J.text(v, "inventory_id").alias("inventory_id"),
            J.text(v, "store_id").alias("store_id"),
            J.text(v, "product_id").alias("product_id"),
            J.whole(v, "quantity_change").alias("quantity_change"),
            J.whole(v, "previous_quantity").alias("previous_quantity"),
            J.timestamp(v, "timestamp").alias("event_time"),
            _broker_time()]
    return select_objects(messages, INVENTORY_TOPIC, cols,
                          J.is_present(v, "inventory_id") & J.has_key(v, "quantity_change"))
