-- Days with a stock reading, out-of-stock and low-stock days, and units sold on
-- out-of-stock days per (store, product), from the day's closing reading.
WITH sales AS (
    SELECT * FROM fact_sales QUALIFY row_number() OVER (PARTITION BY sale_id) = 1
), inv AS (
    SELECT * FROM fact_inventory QUALIFY row_number() OVER (PARTITION BY inventory_id) = 1
), sold AS (
    SELECT store_key, product_key, date_key, sum(quantity) AS units_sold
    FROM sales GROUP BY ALL
), stock AS (
    SELECT store_key, product_key, date_key, quantity_on_hand AS closing_stock, reorder_point
    FROM inv
    QUALIFY row_number() OVER (PARTITION BY store_key, product_key, date_key
                               ORDER BY last_updated DESC, inventory_id DESC) = 1
), daily AS (
    SELECT coalesce(s.store_key, k.store_key) AS store_key,
           coalesce(s.product_key, k.product_key) AS product_key,
           coalesce(s.date_key, k.date_key) AS date_key,
           coalesce(s.units_sold, 0) AS units_sold, k.closing_stock, k.reorder_point
    FROM sold s FULL OUTER JOIN stock k
      ON s.store_key = k.store_key AND s.product_key = k.product_key
     AND s.date_key = k.date_key
), agg AS (
    SELECT store_key, product_key,
           count(*) FILTER (WHERE closing_stock IS NOT NULL) AS days_observed,
           count(*) FILTER (WHERE closing_stock <= 0) AS out_of_stock_days,
           count(*) FILTER (WHERE closing_stock <= reorder_point) AS low_stock_days,
           sum(units_sold) AS units_sold,
           coalesce(sum(units_sold) FILTER (WHERE closing_stock <= 0), 0)
               AS units_sold_out_of_stock,
           min(date_key) FILTER (WHERE closing_stock IS NOT NULL) AS first_reading_date,
           max(date_key) FILTER (WHERE closing_stock IS NOT NULL) AS last_reading_date
    FROM daily GROUP BY ALL
)
SELECT *, 1.0 - CASE WHEN days_observed > 0
                     THEN out_of_stock_days::DOUBLE / days_observed END AS in_stock_rate
FROM agg
