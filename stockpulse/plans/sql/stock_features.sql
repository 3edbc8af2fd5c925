WITH i AS (SELECT DISTINCT * FROM fact_inventory),
s AS (SELECT DISTINCT * FROM fact_sales),
p AS (SELECT i.store_key, i.product_key, i.quantity_on_hand, s.quantity, s.unit_price
      FROM i JOIN s ON i.store_key = s.store_key AND i.product_key = s.product_key)
SELECT store_key, product_key, AVG(quantity_on_hand) AS avg_stock_level,
       STDDEV_SAMP(quantity_on_hand) AS stock_volatility,
       COUNT(*) FILTER (WHERE quantity_on_hand <= 0) AS stock_out_events,
       CAST(SUM(quantity) AS BIGINT) AS total_sales, COUNT(*) AS sales_count,
       AVG(unit_price) AS avg_price,
       COUNT(*) FILTER (WHERE quantity_on_hand <= 0) / COUNT(*) AS stock_out_rate,
       CASE WHEN AVG(quantity_on_hand) > 0 THEN SUM(quantity) / AVG(quantity_on_hand) ELSE 0 END AS sales_per_stock
FROM p GROUP BY 1, 2
