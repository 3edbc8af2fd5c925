-- Units sold per (store, product) over the 7 and 30 days before 2026-04-01,
-- daily rates, and days of supply from the newest stock observation.
WITH sales AS (
    SELECT * FROM fact_sales QUALIFY row_number() OVER (PARTITION BY sale_id) = 1
), sold AS (
    SELECT store_key, product_key,
           sum(CASE WHEN date_key >= DATE '2026-03-25' THEN quantity ELSE 0 END) AS units_7d,
           sum(quantity) AS units_30d,
           max(date_key) AS last_sale_date
    FROM sales
    WHERE date_key >= DATE '2026-03-02' AND date_key < DATE '2026-04-01'
    GROUP BY ALL
), latest AS (
    SELECT store_key, product_key, quantity_on_hand AS stock_on_hand, reorder_point
    FROM fact_inventory
    QUALIFY row_number() OVER (PARTITION BY store_key, product_key
                               ORDER BY last_updated DESC, inventory_id DESC) = 1
), both_sides AS (
    SELECT coalesce(s.store_key, l.store_key) AS store_key,
           coalesce(s.product_key, l.product_key) AS product_key,
           coalesce(s.units_7d, 0) AS units_7d, coalesce(s.units_30d, 0) AS units_30d,
           s.last_sale_date, l.stock_on_hand, l.reorder_point
    FROM sold s FULL OUTER JOIN latest l
      ON s.store_key = l.store_key AND s.product_key = l.product_key
)
SELECT store_key, product_key, units_7d, units_30d,
       units_7d::DOUBLE / 7 AS daily_rate_7d,
       units_30d::DOUBLE / 30 AS daily_rate_30d,
       last_sale_date, stock_on_hand, reorder_point,
       CASE WHEN units_30d > 0
            THEN CASE WHEN stock_on_hand IS NOT NULL THEN greatest(stock_on_hand, 0) END::DOUBLE
                 / (units_30d::DOUBLE / 30) END
           AS days_of_supply
FROM both_sides
