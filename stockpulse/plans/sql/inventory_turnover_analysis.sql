WITH i AS (SELECT DISTINCT * FROM fact_inventory WHERE date_key >= DATE '2026-04-01' - INTERVAL 30 DAY),
s AS (SELECT DISTINCT * FROM fact_sales WHERE date_key >= DATE '2026-04-01' - INTERVAL 30 DAY),
p AS (SELECT st.store_name, pr.product_name, pr.category, i.quantity_on_hand, s.quantity,
             s.date_key AS sale_date
      FROM i JOIN s ON i.store_key = s.store_key AND i.product_key = s.product_key
             JOIN dim_store st ON i.store_key = st.store_key
             JOIN dim_product pr ON i.product_key = pr.product_key)
SELECT store_name, product_name, category, AVG(quantity_on_hand) AS avg_stock_level,
       CAST(SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS BIGINT) AS total_sold,
       SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) / AVG(quantity_on_hand) AS turnover_ratio,
       COUNT(DISTINCT sale_date) AS days_with_sales
FROM p GROUP BY 1, 2, 3
HAVING SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) > 0 AND AVG(quantity_on_hand) > 0
