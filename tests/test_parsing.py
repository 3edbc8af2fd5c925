"""Parsing and validation of hand-made broker messages, odd ones included.

All message payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stockpulse.operators import parsing as P

ENVELOPE = ("key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int")
T0 = dt.datetime(2026, 3, 30, 12, 0, 0)


def _msg(offset, value, topic=P.SALES_TOPIC, key=None, partition=0):
    raw = value.encode("utf-8") if isinstance(value, str) else value
    if isinstance(value, dict):
        raw = json.dumps(value).encode("utf-8")
    return (key, raw, topic, partition, offset, T0 + dt.timedelta(seconds=offset), 0)


GOOD_SALE = {"transaction_id": "t1", "store_id": "STORE1", "product_id": "SKU1", "quantity": 2,
             "unit_price": 9.5, "total_amount": 19.0, "timestamp": "2026-03-30T11:59:00.123456",
             "customer_id": "C1", "payment_method": "cash", "store_region": "West",
             "product_category": "Toys", "event_type": "sales_transaction", "event_version": "1.0"}


@pytest.fixture(scope="module")
def messages(spark):
    rows = [
        _msg(1, GOOD_SALE, key=b"t1"),
        _msg(1, GOOD_SALE, key=b"t1"),                         # redelivered copy
        _msg(2, dict(GOOD_SALE, transaction_id="t2", quantity="3")),    # quoted number
        _msg(3, dict(GOOD_SALE, transaction_id="t3", customer_id=None)),
        _msg(4, dict(GOOD_SALE, transaction_id="t4", total_amount=25.0)),  # total mismatch
        _msg(5, dict(GOOD_SALE, transaction_id="t5", quantity=-1, total_amount=-9.5)),
        _msg(6, dict(GOOD_SALE, transaction_id="t6", timestamp="not a time")),
        _msg(7, "[1, 2, 3]"),
        _msg(8, '{"transaction_id": "t8", "store_id": '),       # truncated JSON
        _msg(9, ""),
        _msg(10, None),
        _msg(11, b"\xff\xfenot utf8"),
        _msg(12, {k: v for k, v in GOOD_SALE.items() if k != "transaction_id"}),
        _msg(13, dict(GOOD_SALE, transaction_id="t13", quantity=2.0, total_amount=19.0)),
        _msg(14, {"inventory_id": "i1", "store_id": "STORE1", "product_id": "SKU1",
                  "quantity_change": -2, "new_quantity": 8, "previous_quantity": 10,
                  "reason": "sale", "timestamp": "2026-03-30T11:58:00"}, P.INVENTORY_TOPIC),
        _msg(15, {"inventory_id": "i2", "store_id": "STORE1", "product_id": "SKU1",
                  "quantity_change": 5, "new_quantity": -1, "reason": "gift",
                  "timestamp": "2026-03-30T11:58:30"}, P.INVENTORY_TOPIC),
        _msg(16, {"inventory_id": "i3", "store_id": "STORE1", "product_id": "SKU1",
                  "quantity_change": 5, "new_quantity": 13, "reason": "Theft",
                  "timestamp": "2026-03-30T11:59:30"}, P.INVENTORY_TOPIC),
        _msg(17, {"event_id": "e1", "customer_id": "C1", "action": "view",
                  "timestamp": "2026-03-30T11:59:30"}, P.CUSTOMER_TOPIC),
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def test_normalize_sales_types_and_copies(messages):
    rows = {r["offset"]: r for r in P.normalize_sales(messages).collect()}
    # Copies count once; arrays, broken JSON and the message without an id drop out.
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 13]
    assert rows[1]["quantity"] == 2 and rows[1]["unit_price"] == 9.5
    assert rows[1]["sale_timestamp"] == dt.datetime(2026, 3, 30, 11, 59, 0, 123456)
    assert rows[2]["quantity"] is None                 # "3" is text, not a whole number
    assert rows[3]["customer_id"] is None
    assert rows[6]["sale_timestamp"] is None
    assert rows[13]["quantity"] is None                # 2.0 is not written as a whole number
    assert rows[1]["broker_timestamp"] == T0 + dt.timedelta(seconds=1)


def test_dead_letters_partition_main_topics(messages):
    dead = {r["offset"]: r for r in P.dead_letters(messages).collect()}
    assert sorted(dead) == [7, 8, 9, 10, 11]
    assert dead[10]["raw_value"] is None
    assert all(r["parse_error"] for r in dead.values())
    assert "�" in dead[11]["raw_value"]           # invalid bytes replaced
    objects = P.json_objects(messages, P.MAIN_TOPICS).select("offset").distinct().count()
    main = messages.where(messages.topic.isin(*P.MAIN_TOPICS)).select("offset").distinct().count()
    assert objects + len(dead) == main


def test_validate_sales_first_failure(messages):
    got = {r["offset"]: (r["is_valid"], r["error"]) for r in P.validate_sales(messages).collect()}
    assert got[1] == (True, None)
    assert got[2] == (False, "type_quantity")
    assert got[3] == (False, "type_customer_id")         # null is a wrong type
    assert got[4] == (False, "total_mismatch")
    assert got[5] == (False, "bad_quantity")
    assert got[12] == (False, "missing_transaction_id")
    assert got[13] == (False, "type_quantity")
    assert 7 not in got and 17 not in got


def test_validate_movements_and_unusual_reason(messages):
    got = {r["offset"]: (r["is_valid"], r["error"], r["unusual_reason"])
           for r in P.validate_movements(messages).collect()}
    assert got[14] == (True, None, False)
    assert got[15] == (False, "bad_new_quantity", False)
    assert got[16] == (True, None, True)                 # case matters: "Theft"


def test_required_fields_keep_null_values(spark):
    rows = [_msg(1, dict(GOOD_SALE, customer_id=None, unit_price=None)),
            _msg(2, {k: v for k, v in GOOD_SALE.items() if k != "unit_price"})]
    got = [r["offset"] for r in P.required_field_filter(spark.createDataFrame(rows, ENVELOPE))
           .collect()]
    assert got == [1]


def test_movements_normalized(messages):
    rows = {r["offset"]: r for r in P.normalize_movements(messages).collect()}
    assert sorted(rows) == [14, 15, 16]
    assert rows[14]["current_stock"] == 8 and rows[14]["previous_quantity"] == 10
    assert rows[15]["previous_quantity"] is None


def test_topic_replay_numbers_as_text(spark):
    rows = [_msg(1, {"sale_id": "s1", "product_id": "SKU1", "store_id": "STORE1",
                     "quantity": 3, "price": 12.50, "timestamp": "2026-03-30T10:00:00"},
                 key=None),
            _msg(2, {"inventory_id": "i1", "product_id": "SKU1", "store_id": "STORE1",
                     "quantity": 40, "timestamp": "2026-03-30T10:00:00"}, P.INVENTORY_TOPIC)]
    got = {r["offset"]: r for r in P.topic_replay(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert got[1]["quantity"] == "3" and got[1]["price"] == "12.5"
    assert got[1]["sale_or_inventory_id"] == "s1"
    assert got[2]["price"] is None and got[2]["sale_or_inventory_id"] == "i1"
