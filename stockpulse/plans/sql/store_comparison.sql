WITH s AS (SELECT DISTINCT * FROM fact_sales WHERE date_key >= DATE '2026-04-01' - INTERVAL 30 DAY)
SELECT st.store_name, st.region, st.store_type, st.square_footage,
       COUNT(DISTINCT NULLIF(customer_id, '')) AS unique_customers, COUNT(*) AS total_transactions,
       SUM(revenue) AS total_revenue, SUM(profit) AS total_profit, AVG(revenue) AS avg_transaction_value,
       CASE WHEN st.square_footage = 0 THEN NULL ELSE CAST(SUM(revenue) AS DOUBLE) / st.square_footage END AS revenue_per_sqft,
       CASE WHEN st.square_footage = 0 THEN NULL ELSE COUNT(*) / st.square_footage END AS transactions_per_sqft
FROM s JOIN dim_store st ON s.store_key = st.store_key
GROUP BY 1, 2, 3, 4
ORDER BY revenue_per_sqft DESC NULLS LAST
