"""Batch KPIs over the whole sales and stock history.

Dimensions are joined *after* aggregating the facts by their keys: the store
and product attributes are functions of ``store_key`` / ``product_key`` (the
catalog keys are unique), so the result is the same as joining first, while the
join only sees one row per aggregated group instead of one per sale. Catalyst
does not push aggregates below joins by itself.

Sums of money stay decimal; means and ratios are doubles. Distinct customer
counts are exact by default: Spark de-duplicates (group, customer) pairs on
the map side before shuffling, which also spreads one busy group over many
tasks. ``exact=False`` switches to HyperLogLog++ estimates (5% relative error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.common import (as_date, avg_double, dense_rank_desc,
                                         distinct_count, non_empty, ratio, ratio_or_zero)
from stockpulse.operators import sequence
from stockpulse.session import cut_lineage
from stockpulse.sources.warehouse import unique_sales

PRODUCT_ATTRS = ("product_key", "product_name", "category", "brand")
STORE_ATTRS = ("store_key", "store_name", "region", "square_footage")


def daily_sales_kpis(sales: DataFrame, products: DataFrame, stores: DataFrame,
                     exact: bool = True) -> DataFrame:
    """Daily sales KPIs per (day, store, region, product, category, brand).

    ``sales`` must already hold one row per sale. Stores and products are
    joined left, so unmatched keys keep NULL attributes.
    """
    day = F.to_date("transaction_time").alias("sale_date")
    agg = (sales.groupBy(day, "store_key", "product_key")
           .agg(F.sum("quantity").alias("daily_quantity"),
                F.sum("revenue").alias("daily_revenue"),
                F.count(F.lit(1)).alias("daily_transactions"),
                distinct_count(non_empty("customer_id"), exact).alias("daily_customers"),
                avg_double("unit_price").alias("avg_unit_price")))
    joined = (agg.join(stores.select("store_key", "region"), "store_key", "left")
              .join(products.select("product_key", "category", "brand"), "product_key", "left"))
    return joined.select(
        "sale_date", "store_key", "region", "product_key", "category", "brand",
        F.col("daily_quantity").cast("bigint").alias("daily_quantity"),
        "daily_revenue", "daily_transactions",
        F.col("daily_customers").cast("bigint").alias("daily_customers"),
        "avg_unit_price",
        ratio("daily_revenue", "daily_transactions").alias("avg_transaction_value"),
        ratio("daily_revenue", "daily_customers").alias("revenue_per_customer"),
    )


INVENTORY_COLS = ("inventory_id", "date_key", "product_key", "store_key",
                  "quantity_on_hand", "reorder_point", "safety_stock", "last_updated")


def latest_inventory(inventory: DataFrame) -> DataFrame:
    """Exactly one newest observation per (store, product): greatest
    ``last_updated``, then greatest ``inventory_id``.

    ``max_by`` is an aggregate with a map-side partial phase, so a store and
    product holding a large share of the rows is reduced before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in INVENTORY_COLS])
    newest = (inventory.groupBy("store_key", "product_key")
              .agg(F.max_by(row, F.struct("last_updated", "inventory_id")).alias("r")))
    return newest.select(*[F.col(f"r.{c}").alias(c) for c in INVENTORY_COLS])


def inventory_kpis(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Stock health per (store, category, brand) over the newest observations."""
    df = latest.join(products.select("product_key", "category", "brand"), "product_key", "left")
    q = F.col("quantity_on_hand")
    agg = (df.groupBy("store_key", "category", "brand")
           .agg(F.sum(q).cast("bigint").alias("total_stock"),
                F.count_if(q <= 0).alias("out_of_stock_items"),
                F.count_if(q <= F.col("reorder_point")).alias("low_stock_items"),
                avg_double(q).alias("avg_stock_level"),
                F.count(F.lit(1)).alias("total_products")))
    return agg.select(
        "store_key", "category", "brand", "total_stock", "out_of_stock_items",
        "low_stock_items", "avg_stock_level", "total_products",
        (ratio("out_of_stock_items", "total_products") * 100).alias("out_of_stock_rate"),
        (ratio("low_stock_items", "total_products") * 100).alias("low_stock_rate"),
    )


def product_ranking(sales: DataFrame, products: DataFrame, customer_base: int = 1000,
                    exact: bool = True) -> DataFrame:
    """All-time product ranking by revenue and units with a combined score."""
    agg = (sales.groupBy("product_key")
           .agg(F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
                F.sum("revenue").alias("total_revenue"),
                F.count(F.lit(1)).alias("total_transactions"),
                distinct_count(non_empty("customer_id"), exact).cast("bigint")
                .alias("unique_customers"),
                avg_double("unit_price").alias("avg_selling_price"),
                F.to_date(F.min("transaction_time")).alias("first_sale_date"),
                F.to_date(F.max("transaction_time")).alias("last_sale_date")))
    # The per-product table is small; it is checkpointed once so the two rank
    # passes (each reading it twice) do not rescan and re-aggregate the sales.
    df = cut_lineage(agg.join(products.select(*PRODUCT_ATTRS), "product_key", "left"))
    df = dense_rank_desc(df, "total_revenue", "revenue_rank")
    df = dense_rank_desc(df, "total_quantity_sold", "quantity_rank")
    return df.select(
        "product_key", "product_name", "category", "brand", "total_quantity_sold",
        "total_revenue", "total_transactions", "unique_customers", "avg_selling_price",
        "first_sale_date", "last_sale_date",
        ratio("total_quantity_sold", "total_transactions").alias("avg_quantity_per_transaction"),
        ratio("total_revenue", "total_transactions").alias("revenue_per_transaction"),
        (F.col("unique_customers").cast("double") / customer_base * 100)
        .alias("customer_penetration_rate"),
        "revenue_rank", "quantity_rank",
        ((F.lit(200) - F.col("revenue_rank") - F.col("quantity_rank")) / 2.0)
        .alias("performance_score"),
    )


def store_ranking(sales: DataFrame, stores: DataFrame, exact: bool = True) -> DataFrame:
    """All-time store ranking by revenue and revenue per square foot."""
    agg = (sales.groupBy("store_key")
           .agg(F.sum("revenue").alias("total_revenue"),
                F.count(F.lit(1)).alias("total_transactions"),
                distinct_count(non_empty("customer_id"), exact).cast("bigint")
                .alias("unique_customers"),
                F.sum("quantity").cast("bigint").alias("total_quantity_sold")))
    df = cut_lineage(agg.join(stores.select(*STORE_ATTRS), "store_key", "left")
                     .withColumn("revenue_per_sqft", ratio("total_revenue", "square_footage")))
    df = dense_rank_desc(df, "total_revenue", "revenue_rank")
    df = dense_rank_desc(df, "revenue_per_sqft", "efficiency_rank")
    return df.select(
        "store_key", "store_name", "region", "square_footage", "total_revenue",
        "total_transactions", "unique_customers", "total_quantity_sold",
        ratio("total_revenue", "total_transactions").alias("avg_transaction_value"),
        ratio("total_revenue", "unique_customers").alias("revenue_per_customer"),
        ratio("total_transactions", "unique_customers").alias("transactions_per_customer"),
        "revenue_per_sqft", "revenue_rank", "efficiency_rank",
        ((F.lit(200) - F.col("revenue_rank") - F.col("efficiency_rank")) / 2.0)
        .alias("overall_score"),
    )


def _top_by_revenue(totals: DataFrame, k: int) -> DataFrame:
    """Rows with one of the ``k`` highest revenues, and its dense rank.

    The k values are found without ranking all rows, and being k rows they can be sent to
    every task. A missing revenue comes last."""
    best = totals.select("total_revenue").distinct().orderBy(F.desc_nulls_last("total_revenue")).limit(k)
    ranks = best.select(F.col("total_revenue").alias("_revenue"), F.row_number().over(
        Window.orderBy(F.desc_nulls_last("total_revenue"))).alias("revenue_rank"))
    return totals.join(F.broadcast(ranks), F.col("total_revenue").eqNullSafe(F.col("_revenue"))).drop("_revenue")


def top_products(sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Products with revenue rank <= k, ties at the cut included."""
    totals = sales.groupBy("product_key").agg(
        F.sum("revenue").alias("total_revenue"), F.sum("quantity").cast("bigint").alias("total_quantity_sold"))
    return (_top_by_revenue(totals, k).join(products.select("product_key", "product_name"), "product_key", "left")
            .select("product_key", "product_name", "total_revenue", "total_quantity_sold", "revenue_rank")
            .orderBy(F.desc("total_revenue"), "product_key"))


def top_stores(sales: DataFrame, stores: DataFrame, k: int = 5) -> DataFrame:
    """Stores with revenue rank <= k, ties at the cut included."""
    totals = sales.groupBy("store_key").agg(F.sum("revenue").alias("total_revenue"))
    return (_top_by_revenue(totals, k)
            .join(stores.select("store_key", "store_name", "square_footage"), "store_key", "left")
            .select("store_key", "store_name", "total_revenue",
                    ratio("total_revenue", "square_footage").alias("revenue_per_sqft"), "revenue_rank")
            .orderBy(F.desc("total_revenue"), "store_key"))


def daily_report(sales: DataFrame, daily_kpis: DataFrame, inv_kpis: DataFrame,
                 product_rank: DataFrame, store_rank: DataFrame) -> DataFrame:
    """One-row daily report over the KPI tables.

    ``total_customers`` adds up the per-group distinct counts of the daily KPIs
    (a customer buying on two days counts twice); ``distinct_customers`` is the
    true distinct count over all sales.
    """
    s = sales.agg(F.sum("revenue").alias("total_revenue"),
                  F.count(F.lit(1)).alias("total_transactions"),
                  F.count_distinct(non_empty("customer_id")).alias("distinct_customers"))
    d = daily_kpis.agg(F.coalesce(F.sum("daily_customers"), F.lit(0)).cast("bigint")
                       .alias("total_customers"))
    i = inv_kpis.agg(F.avg("out_of_stock_rate").alias("avg_out_of_stock_rate"),
                     F.avg("low_stock_rate").alias("avg_low_stock_rate"))
    p = product_rank.agg(F.count_if(F.col("revenue_rank") <= 10).alias("top_products_count"))
    t = store_rank.agg(F.count_if(F.col("revenue_rank") <= 5).alias("top_stores_count"))
    one = s.crossJoin(d).crossJoin(i).crossJoin(p).crossJoin(t)
    return one.select(
        "total_revenue", "total_transactions", "total_customers", "distinct_customers",
        ratio_or_zero("total_revenue", "total_transactions").alias("revenue_per_transaction"),
        ratio_or_zero("total_revenue", "total_customers").alias("revenue_per_customer"),
        "avg_out_of_stock_rate", "avg_low_stock_rate", "top_products_count", "top_stores_count",
    )


def _top_keys(sales: DataFrame, key: str, k: int, name: str) -> DataFrame:
    """Keys with dense revenue rank <= k, as one array ordered by revenue then key."""
    per_key = cut_lineage(sales.groupBy(key).agg(F.sum("revenue").alias("rev")))
    ranked = dense_rank_desc(per_key, "rev", "_rank").where(F.col("_rank") <= k)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("rev")).alias("neg"), F.col(key))))
    return ranked.agg(F.transform(ordered, lambda s: s[key]).alias(name))


def batch_result_record(sales: DataFrame, inventory: DataFrame,
                        period: str = "DAILY_REPORT") -> DataFrame:
    """One record per batch run: headline KPIs, top lists and stock health."""
    if period not in ("DAILY_REPORT", "WEEKLY_ANALYSIS", "MONTHLY_SUMMARY"):
        raise ValueError(f"unknown period {period!r}")
    s = sales.agg(F.sum("revenue").alias("total_revenue"),
                  F.count(F.lit(1)).alias("total_transactions"))
    tp = _top_keys(sales, "product_key", 10, "top_product_keys")
    ts = _top_keys(sales, "store_key", 5, "top_store_keys")
    latest = latest_inventory(inventory)
    q = F.col("quantity_on_hand")
    stock = latest.agg(F.count_if(q <= F.col("reorder_point")).alias("low_stock_items"),
                       F.count_if(q <= 0).alias("out_of_stock_items"))
    return (s.crossJoin(tp).crossJoin(ts).crossJoin(stock)
            .select(F.lit(period).alias("period"), "total_revenue", "total_transactions",
                    "top_product_keys", "top_store_keys", "low_stock_items",
                    "out_of_stock_items"))


def daily_stock_turnover(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units sold per (store, product, day) against that day's closing stock.

    ``sales`` and ``inventory`` must already hold one row per sale and per
    observation. Each side is reduced to one row per (store, product,
    ``date_key``) before the two meet, so the join pairs one sales total with
    one stock reading instead of every sale with every reading; both
    aggregates hash-partition on the same keys, so the full outer join adds no
    shuffle of its own. A store and product holding a large share of the rows
    is split by day and reduced map-side first.

    The closing stock is the reading with the greatest ``last_updated`` (then
    ``inventory_id``) of the day. Days with sales but no reading keep a NULL
    stock; days with a reading but no sales count zero units sold. The
    sell-through rate is units sold over units sold plus closing stock (stock
    below zero counts as zero); the cover is closing stock over units sold.
    Either is NULL when its divisor is not positive or the day has no reading.
    """
    keys = ["store_key", "product_key", "date_key"]
    sold = (sales.groupBy(*keys)
            .agg(F.sum("quantity").cast("bigint").alias("units_sold"),
                 F.sum("revenue").alias("revenue"),
                 F.count(F.lit(1)).alias("sale_lines")))
    reading = F.struct("quantity_on_hand", "reorder_point")
    stock = (inventory.groupBy(*keys)
             .agg(F.max_by(reading, F.struct("last_updated", "inventory_id")).alias("r"),
                  F.count(F.lit(1)).alias("stock_readings"))
             .select(*keys, F.col("r.quantity_on_hand").alias("closing_stock"),
                     F.col("r.reorder_point").alias("reorder_point"), "stock_readings"))
    both = sold.join(stock, keys, "full")
    units = F.coalesce(F.col("units_sold"), F.lit(0).cast("bigint"))
    on_hand = F.when(F.col("closing_stock").isNotNull(),
                     F.greatest(F.col("closing_stock"), F.lit(0)).cast("double"))
    sold_d = units.cast("double")
    return both.select(
        *keys,
        units.alias("units_sold"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(20,2)")).alias("revenue"),
        F.coalesce(F.col("sale_lines"), F.lit(0).cast("bigint")).alias("sale_lines"),
        "closing_stock", "reorder_point",
        F.coalesce(F.col("stock_readings"), F.lit(0).cast("bigint")).alias("stock_readings"),
        F.try_divide(sold_d, F.when(sold_d + on_hand > 0, sold_d + on_hand))
        .alias("sell_through_rate"),
        F.try_divide(F.col("closing_stock").cast("double"), F.when(sold_d > 0, sold_d))
        .alias("days_of_cover"),
        (F.col("closing_stock") <= F.col("reorder_point")).alias("below_reorder_point"),
    )


# Revenue share bounds of the ABC classes: A up to 80%, B up to 95%, C the rest.
ABC_BOUNDS = (("A", 0.80), ("B", 0.95))


def store_abc_classes(sales: DataFrame) -> DataFrame:
    """ABC (Pareto) class of every product each store sells, by net revenue.

    ``sales`` must already hold one row per sale. Products are ordered per store
    by revenue (largest first, then ``product_key``); a product's class follows
    from the share of store revenue taken by the products ranked before it:
    below 80% is A, below 95% is B, the rest C. The class is NULL when the
    store's net revenue is not positive.

    Sales are reduced to one row per (store, product) with a map-side partial
    aggregate before anything is ordered, so the per-store window sees at most
    one row per product of the catalog, however many sale lines a busy store
    holds; stores are spread over tasks by the window's partitioning.
    """
    per_pair = (sales.groupBy("store_key", "product_key")
                .agg(F.sum("revenue").alias("revenue"),
                     F.sum("quantity").cast("bigint").alias("units_sold")))
    order = Window.partitionBy("store_key").orderBy(F.desc("revenue"), "product_key")
    whole = Window.partitionBy("store_key")
    ranked = per_pair.select(
        "store_key", "product_key", "revenue", "units_sold",
        F.row_number().over(order).alias("revenue_rank"),
        F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, 0))
        .alias("_cum"),
        F.sum("revenue").over(whole).alias("_total"))
    total = F.when(F.col("_total") > 0, F.col("_total").cast("double"))
    before = F.try_divide((F.col("_cum") - F.col("revenue")).cast("double"), total)
    klass = F.when(total.isNull(), F.lit(None).cast("string"))
    for name, bound in ABC_BOUNDS:
        klass = klass.when(before < bound, F.lit(name))
    return ranked.select(
        "store_key", "product_key", "revenue", "units_sold", "revenue_rank",
        F.try_divide(F.col("revenue").cast("double"), total).alias("revenue_share"),
        F.try_divide(F.col("_cum").cast("double"), total).alias("cumulative_share"),
        klass.otherwise(F.lit("C")).alias("abc_class"))


def sales_velocity(sales: DataFrame, inventory: DataFrame, as_of: str = "2026-04-01",
                   short_days: int = 7, long_days: int = 30) -> DataFrame:
    """Recent daily sales rate and days of supply per (store, product).

    ``sales`` are the stored sale lines (copies are removed here, after the
    date filter, so the filter reaches the scan). The stock on hand is the
    newest observation per (store, product) in ``inventory``: greatest
    ``last_updated``, then greatest ``inventory_id``, reading only the columns
    it needs. Over the ``long_days`` days before
    ``as_of`` (``date_key`` in ``[as_of - long_days, as_of)``), units sold are
    summed for the whole span and for its last ``short_days`` days and divided
    by the span lengths. Days of supply is the newest stock on hand (below zero
    counts as zero) over the long-span rate; NULL when nothing sold or the
    pair has no stock observation.

    The date filter reaches the scan, sales are reduced to one row per key
    with a map-side partial aggregate, as is the stock side, so the full
    outer join pairs one row with one row on the aggregates' partitioning. Pairs with
    stock but no recent sales keep zero rates.
    """
    keys = ["store_key", "product_key"]
    end = as_date(as_of)
    recent = unique_sales(sales.where((F.col("date_key") >= F.date_sub(end, long_days))
                                      & (F.col("date_key") < end)))
    short = F.col("date_key") >= F.date_sub(end, short_days)
    sold = recent.groupBy(*keys).agg(
        F.sum(F.when(short, F.col("quantity")).otherwise(0)).cast("bigint").alias("units_short"),
        F.sum("quantity").cast("bigint").alias("units_long"),
        F.max("date_key").alias("last_sale_date"))
    stock = (inventory.groupBy(*keys)
             .agg(F.max_by(F.struct("quantity_on_hand", "reorder_point"),
                           F.struct("last_updated", "inventory_id")).alias("r"))
             .select(*keys, F.col("r.quantity_on_hand").alias("stock_on_hand"),
                     F.col("r.reorder_point").alias("reorder_point")))
    both = sold.join(stock, keys, "full")
    units_short = F.coalesce(F.col("units_short"), F.lit(0).cast("bigint"))
    units_long = F.coalesce(F.col("units_long"), F.lit(0).cast("bigint"))
    rate_long = units_long.cast("double") / long_days
    on_hand = F.when(F.col("stock_on_hand").isNotNull(),
                     F.greatest(F.col("stock_on_hand"), F.lit(0)).cast("double"))
    return both.select(
        *keys, units_short.alias(f"units_{short_days}d"), units_long.alias(f"units_{long_days}d"),
        (units_short.cast("double") / short_days).alias(f"daily_rate_{short_days}d"),
        rate_long.alias(f"daily_rate_{long_days}d"),
        "last_sale_date", "stock_on_hand", "reorder_point",
        F.try_divide(on_hand, F.when(rate_long > 0, rate_long)).alias("days_of_supply"))


def stock_availability(daily: DataFrame) -> DataFrame:
    """In-stock rate per (store, product) over the days with a stock reading.

    ``daily`` is the output of :func:`daily_stock_turnover`. A day counts as
    out of stock when its closing stock is zero or below, and as low when it
    is at or below the reorder point. Units sold on out-of-stock days are sales
    recorded on a day that closed with no stock. Days without a reading are
    left out of the day counts but their units count toward ``units_sold``.
    The aggregate is keyed by a prefix of the daily table's keys and reduced
    map-side before its shuffle.
    """
    read = F.col("closing_stock").isNotNull()
    out = read & (F.col("closing_stock") <= 0)
    low = read & (F.col("closing_stock") <= F.col("reorder_point"))
    agg = daily.groupBy("store_key", "product_key").agg(
        F.count_if(read).alias("days_observed"),
        F.count_if(out).alias("out_of_stock_days"),
        F.count_if(low).alias("low_stock_days"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum(F.when(out, F.col("units_sold")).otherwise(0)).cast("bigint")
        .alias("units_sold_out_of_stock"),
        F.min(F.when(read, F.col("date_key"))).alias("first_reading_date"),
        F.max(F.when(read, F.col("date_key"))).alias("last_reading_date"))
    return agg.select(
        "*", (F.lit(1.0) - ratio("out_of_stock_days", "days_observed")).alias("in_stock_rate"))


def restock_recency(inventory: DataFrame, as_of: str = "2026-04-01") -> DataFrame:
    """Restocks and stock age per (store, product) from the stock observations.

    ``inventory`` must already hold one row per observation. Observations are
    ordered by ``last_updated`` then ``inventory_id`` within each store and
    product (those without a time are left out); a restock is an observation
    whose stock on hand is above the one before it. The result gives the
    number of observations and restocks, the newest stock on hand, the times
    of the newest observation and restock, and whole days from each to
    ``as_of``.

    The previous observation comes from the bucketed lag of
    :func:`stockpulse.operators.sequence.framed`, so a store and product
    holding a large share of the rows is spread over time buckets instead of
    one ordered task; the per-key totals are reduced map-side.
    """
    keys = ["store_key", "product_key"]
    order = ["last_updated", "inventory_id"]
    timed = inventory.where(F.col("last_updated").isNotNull()).select(
        *keys, "inventory_id", "last_updated", "quantity_on_hand")
    seq = sequence.framed(timed, keys, order, "last_updated", 1,
                          lambda w: {"_prev": F.lag("quantity_on_hand").over(w)})
    restock = F.col("quantity_on_hand") > F.col("_prev")
    agg = seq.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(restock).alias("restocks"),
        F.max_by(F.col("quantity_on_hand"), F.struct(*order)).alias("stock_on_hand"),
        F.max("last_updated").alias("last_observation_time"),
        F.max(F.when(restock, F.col("last_updated"))).alias("last_restock_time"))
    day = as_date(as_of)
    return agg.select(
        "*",
        F.datediff(day, F.to_date("last_observation_time")).alias("days_since_observation"),
        F.datediff(day, F.to_date("last_restock_time")).alias("days_since_restock"))
