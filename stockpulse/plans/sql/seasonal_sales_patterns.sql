WITH s AS (SELECT DISTINCT * FROM fact_sales WHERE date_key >= DATE '2026-04-01' - INTERVAL 365 DAY)
SELECT CAST(month(s.date_key) AS INTEGER) AS month, CAST(isodow(s.date_key) AS INTEGER) AS day_of_week,
       CASE WHEN isodow(s.date_key) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       p.category, st.region, COUNT(*) AS transaction_count,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, SUM(revenue) AS total_revenue,
       AVG(revenue) AS avg_transaction_value
FROM s JOIN dim_product p ON s.product_key = p.product_key
       JOIN dim_store st ON s.store_key = st.store_key
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1, 2, 4
