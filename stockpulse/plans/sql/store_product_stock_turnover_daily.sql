-- Units sold per (store, product, day) against the newest stock reading of that day.
WITH sales AS (
    SELECT * FROM fact_sales QUALIFY row_number() OVER (PARTITION BY sale_id) = 1
), inv AS (
    SELECT * FROM fact_inventory QUALIFY row_number() OVER (PARTITION BY inventory_id) = 1
), sold AS (
    SELECT store_key, product_key, date_key, sum(quantity) AS units_sold,
           sum(revenue) AS revenue, count(*) AS sale_lines
    FROM sales GROUP BY ALL
), ranked AS (
    SELECT store_key, product_key, date_key, quantity_on_hand, reorder_point,
           row_number() OVER (PARTITION BY store_key, product_key, date_key
                              ORDER BY last_updated DESC, inventory_id DESC) AS rn,
           count(*) OVER (PARTITION BY store_key, product_key, date_key) AS stock_readings
    FROM inv
), stock AS (
    SELECT store_key, product_key, date_key, quantity_on_hand AS closing_stock,
           reorder_point, stock_readings
    FROM ranked WHERE rn = 1
), both_sides AS (
    SELECT coalesce(s.store_key, k.store_key) AS store_key,
           coalesce(s.product_key, k.product_key) AS product_key,
           coalesce(s.date_key, k.date_key) AS date_key,
           coalesce(s.units_sold, 0) AS units_sold,
           coalesce(s.revenue, 0) AS revenue,
           coalesce(s.sale_lines, 0) AS sale_lines,
           k.closing_stock, k.reorder_point,
           coalesce(k.stock_readings, 0) AS stock_readings
    FROM sold s FULL OUTER JOIN stock k
      ON s.store_key = k.store_key AND s.product_key = k.product_key
     AND s.date_key = k.date_key
)
SELECT store_key, product_key, date_key, units_sold, revenue, sale_lines,
       closing_stock, reorder_point, stock_readings,
       CASE WHEN closing_stock IS NOT NULL AND units_sold + greatest(closing_stock, 0) > 0
            THEN units_sold::DOUBLE / (units_sold + greatest(closing_stock, 0)) END
           AS sell_through_rate,
       CASE WHEN units_sold > 0 THEN closing_stock::DOUBLE / units_sold END AS days_of_cover,
       closing_stock <= reorder_point AS below_reorder_point
FROM both_sides
