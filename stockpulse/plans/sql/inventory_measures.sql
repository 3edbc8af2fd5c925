WITH i AS (SELECT DISTINCT * FROM fact_inventory),
s AS (SELECT DISTINCT * FROM fact_sales),
a AS (SELECT store_key, CAST(SUM(quantity_on_hand) AS BIGINT) AS current_stock_level,
             COUNT(*) FILTER (WHERE quantity_on_hand <= reorder_point) AS low_stock_items,
             AVG(quantity_on_hand) AS avg_stock_level
      FROM i GROUP BY store_key),
b AS (SELECT store_key, CAST(SUM(quantity) AS BIGINT) AS units_sold FROM s GROUP BY store_key)
SELECT a.store_key, current_stock_level, low_stock_items, avg_stock_level,
       COALESCE(units_sold, 0) AS units_sold,
       CASE WHEN avg_stock_level = 0 THEN NULL ELSE COALESCE(units_sold, 0) / avg_stock_level END AS stock_turnover
FROM a LEFT JOIN b ON a.store_key = b.store_key
