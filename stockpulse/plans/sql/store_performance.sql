WITH s AS (SELECT DISTINCT * FROM fact_sales WHERE date_key >= DATE '2026-04-01' - INTERVAL 7 DAY)
SELECT s.store_key, st.store_name, st.region, st.store_type,
       COUNT(DISTINCT sale_id) AS total_transactions, SUM(revenue) AS total_revenue,
       SUM(profit) AS total_profit, AVG(revenue) AS avg_transaction_value
FROM s JOIN dim_store st ON s.store_key = st.store_key
GROUP BY 1, 2, 3, 4
