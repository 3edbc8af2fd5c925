"""Stock planning reports on small tables made up for the tests, with edge cases, and the
ABC classes against a plain Python computation on random data."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from stockpulse.operators import kpis as K

SALES = ("sale_id string, date_key date, product_key string, store_key string, quantity int, "
         "revenue decimal(10,2), transaction_time timestamp")
INVENTORY = ("inventory_id string, date_key date, product_key string, store_key string, "
             "quantity_on_hand int, reorder_point int, safety_stock int, last_updated timestamp")
D = dt.date
T = dt.datetime


def _sale(sid, day, product, store, qty, revenue):
    return (sid, day, product, store, qty, Decimal(revenue),
            T(day.year, day.month, day.day, 12))


def _stock(iid, day, product, store, qoh, rop, hour):
    return (iid, day, product, store, qoh, rop, 0, T(day.year, day.month, day.day, hour))


@pytest.fixture()
def tables(spark):
    sales = spark.createDataFrame([
        _sale("s1", D(2026, 3, 30), "P1", "S1", 4, "40.00"),
        _sale("s1", D(2026, 3, 30), "P1", "S1", 4, "40.00"),   # stored copy
        _sale("s2", D(2026, 3, 30), "P1", "S1", -1, "-10.00"),  # a return
        _sale("s3", D(2026, 3, 20), "P2", "S1", 3, "9.00"),
        _sale("s4", D(2026, 3, 31), "P3", "S1", 2, "1.00"),    # no stock reading
        _sale("s5", D(2026, 3, 31), "P1", "S2", 1, "-5.00"),   # store with negative net
        _sale("s6", D(2025, 1, 1), "P2", "S1", 9, "90.00"),     # outside the velocity span
    ], SALES)
    inventory = spark.createDataFrame([
        _stock("i1", D(2026, 3, 30), "P1", "S1", 10, 5, 8),
        _stock("i2", D(2026, 3, 30), "P1", "S1", 6, 5, 20),     # newest of the day
        _stock("i3", D(2026, 3, 30), "P1", "S1", 6, 5, 20),     # tie on time: greater id wins
        _stock("i4", D(2026, 3, 29), "P2", "S1", -3, 5, 9),     # stock but no sales that day
        _stock("i5", D(2026, 3, 29), "P9", "S3", 7, 2, 9),      # never sold
    ], INVENTORY)
    return sales, inventory


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_daily_stock_turnover_edges(spark, tables):
    sales, inventory = tables
    from stockpulse.sources.warehouse import unique_inventory, unique_sales
    rows = _by(K.daily_stock_turnover(unique_sales(sales), unique_inventory(inventory)).collect(),
               "store_key", "product_key", "date_key")
    day = rows[("S1", "P1", D(2026, 3, 30))]
    assert (day.units_sold, day.sale_lines, day.closing_stock, day.stock_readings) == (3, 2, 6, 3)
    assert day.sell_through_rate == pytest.approx(3 / 9)
    assert day.days_of_cover == pytest.approx(2.0)
    assert day.below_reorder_point is False
    no_reading = rows[("S1", "P3", D(2026, 3, 31))]
    assert no_reading.closing_stock is None and no_reading.sell_through_rate is None
    no_sales = rows[("S1", "P2", D(2026, 3, 29))]
    assert (no_sales.units_sold, no_sales.sale_lines, no_sales.closing_stock) == (0, 0, -3)
    assert no_sales.sell_through_rate is None and no_sales.days_of_cover is None
    assert no_sales.below_reorder_point is True
    assert len(rows) == 7


def test_sales_velocity_edges(spark, tables):
    sales, inventory = tables
    rows = _by(K.sales_velocity(sales, inventory, "2026-04-01").collect(),
               "store_key", "product_key")
    p1 = rows[("S1", "P1")]
    assert (p1.units_7d, p1.units_30d, p1.stock_on_hand) == (3, 3, 6)
    assert p1.days_of_supply == pytest.approx(6 / (3 / 30))
    p2 = rows[("S1", "P2")]
    assert (p2.units_7d, p2.units_30d, p2.last_sale_date) == (0, 3, D(2026, 3, 20))
    assert p2.days_of_supply == 0.0          # negative stock counts as none
    assert rows[("S1", "P3")].days_of_supply is None   # no stock observation
    never = rows[("S3", "P9")]
    assert (never.units_30d, never.daily_rate_30d, never.days_of_supply) == (0, 0.0, None)


def test_abc_null_class_when_store_net_is_not_positive(spark, tables):
    sales, _ = tables
    from stockpulse.sources.warehouse import unique_sales
    rows = _by(K.store_abc_classes(unique_sales(sales)).collect(), "store_key", "product_key")
    assert rows[("S2", "P1")].abc_class is None
    assert rows[("S1", "P2")].revenue_rank == 1 and rows[("S1", "P2")].abc_class == "A"


def _abc_plain(lines):
    per = {}
    for store, product, revenue in lines:
        per.setdefault(store, {}).setdefault(product, Decimal("0"))
        per[store][product] += revenue
    out = {}
    for store, products in per.items():
        total = sum(products.values())
        ordered = sorted(products.items(), key=lambda kv: (-kv[1], kv[0]))
        before = Decimal("0")
        for rank, (product, revenue) in enumerate(ordered, 1):
            if total <= 0:
                klass = None
            else:
                share = float(before) / float(total)
                klass = "A" if share < 0.80 else "B" if share < 0.95 else "C"
            out[(store, product)] = (rank, klass)
            before += revenue
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_abc_equals_plain_python(spark, seed):
    rnd = random.Random(seed)
    day = D(2026, 3, 1)
    rows = []
    for i in range(400):
        # Store S0 is hot: it takes most of the lines.
        store = "S0" if rnd.random() < 0.6 else f"S{rnd.randrange(1, 5)}"
        product = f"P{rnd.randrange(30)}"
        cents = rnd.choice([rnd.randrange(-500, 5000), 1000])   # repeated amounts make ties
        rows.append(_sale(f"x{i}", day, product, store, 1, f"{cents / 100:.2f}"))
    sales = spark.createDataFrame(rows, SALES)
    got = {(r.store_key, r.product_key): (r.revenue_rank, r.abc_class)
           for r in K.store_abc_classes(sales).collect()}
    assert got == _abc_plain([(r[3], r[2], r[5]) for r in rows])


def test_sizing_for_large_inputs():
    from stockpulse.session import sizing_conf
    conf = sizing_conf(100 * 10**12, task_slots=8000)
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
    assert int(conf["spark.sql.shuffle.partitions"]) == -(-30 * 10**12 // (256 << 20))
    small = sizing_conf(10**6, task_slots=8)
    assert small["spark.sql.shuffle.partitions"] == "16"


def test_stock_availability_edges(spark, tables):
    sales, inventory = tables
    from stockpulse.sources.warehouse import unique_inventory, unique_sales
    daily = K.daily_stock_turnover(unique_sales(sales), unique_inventory(inventory))
    rows = _by(K.stock_availability(daily).collect(), "store_key", "product_key")
    p1 = rows[("S1", "P1")]
    assert (p1.days_observed, p1.out_of_stock_days, p1.in_stock_rate) == (1, 0, 1.0)
    p2 = rows[("S1", "P2")]
    assert (p2.days_observed, p2.out_of_stock_days, p2.low_stock_days) == (1, 1, 1)
    assert (p2.units_sold, p2.units_sold_out_of_stock, p2.in_stock_rate) == (12, 0, 0.0)
    p3 = rows[("S1", "P3")]
    assert (p3.days_observed, p3.units_sold, p3.in_stock_rate) == (0, 2, None)


@pytest.mark.parametrize("seed", [4, 5])
def test_restock_recency_equals_plain_python(spark, seed):
    rnd = random.Random(seed)
    base = T(2026, 3, 28)
    rows = []
    for i in range(500):
        # Store S1 with product P1 is busy and its readings span many hour buckets.
        key = ("S1", "P1") if rnd.random() < 0.7 else (f"S{rnd.randrange(2, 4)}", "P2")
        when = base + dt.timedelta(minutes=rnd.randrange(0, 600))   # repeated times make ties
        when = None if rnd.random() < 0.02 else when                  # readings without a time
        rows.append((f"i{i:03d}", when.date() if when else None, key[1], key[0],
                     rnd.randrange(-2, 30), 5, 0, when))
    inventory = spark.createDataFrame(rows, INVENTORY)
    got = {(r.store_key, r.product_key): (r.observations, r.restocks, r.stock_on_hand,
                                          r.last_restock_time, r.days_since_observation)
           for r in K.restock_recency(inventory, "2026-04-01").collect()}
    want = {}
    per = {}
    for iid, _, product, store, qoh, _, _, when in rows:
        if when is not None:
            per.setdefault((store, product), []).append((when, iid, qoh))
    for key, seq in per.items():
        seq.sort()
        restocks = [t for (t, _, q), (_, _, p) in zip(seq[1:], seq) if q > p]
        want[key] = (len(seq), len(restocks), seq[-1][2], max(restocks) if restocks else None,
                     (D(2026, 4, 1) - seq[-1][0].date()).days)
    assert got == want


def test_top_stores_keep_ties_and_put_missing_revenue_last(spark):
    from stockpulse.operators import kpis as K
    sales = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("b", 10.0), ("c", 7.0), ("d", 1.0), ("e", None)],
                                  "store_key string, revenue double")
    stores = spark.createDataFrame([("a", "A", 2), ("b", "B", 0), ("c", "C", None)],
                                   "store_key string, store_name string, square_footage int")
    ranks = {k: [(r.store_key, r.revenue_rank, r.revenue_per_sqft) for r in K.top_stores(sales, stores, k).collect()]
             for k in (2, 9)}
    assert ranks[2] == [("a", 1, 5.0), ("b", 1, None), ("c", 2, None)]
    assert ranks[9] == ranks[2] + [("d", 3, None), ("e", 4, None)]


def test_top_products_equal_the_full_ranking(spark, odd_dir):
    from stockpulse.plans import reports
    top = reports.top_products(spark, odd_dir, 7)
    full = reports.product_ranking(spark, odd_dir).where("revenue_rank <= 7").select(*top.columns)
    assert sorted(map(str, top.collect())) == sorted(map(str, full.collect()))
