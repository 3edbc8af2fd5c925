WITH s AS (SELECT DISTINCT * FROM fact_sales)
SELECT s.product_key, s.store_key, p.category, p.brand, st.region,
       CAST(timezone('UTC', transaction_time) AS DATE) AS day,
       CAST(SUM(quantity) AS BIGINT) AS daily_demand, SUM(revenue) AS daily_revenue,
       COUNT(*) AS transaction_count, AVG(s.unit_price) AS avg_unit_price,
       CAST(dayofweek(CAST(timezone('UTC', transaction_time) AS DATE)) + 1 AS INTEGER) AS day_of_week,
       CAST(month(CAST(timezone('UTC', transaction_time) AS DATE)) AS INTEGER) AS month,
       CASE WHEN dayofweek(CAST(timezone('UTC', transaction_time) AS DATE)) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM s LEFT JOIN dim_product p ON s.product_key = p.product_key
       LEFT JOIN dim_store st ON s.store_key = st.store_key
GROUP BY 1, 2, 3, 4, 5, 6
