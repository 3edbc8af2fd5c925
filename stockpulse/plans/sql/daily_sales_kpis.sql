WITH s AS (SELECT DISTINCT * FROM fact_sales)
SELECT CAST(timezone('UTC', s.transaction_time) AS DATE) AS sale_date, s.store_key, st.region,
       s.product_key, p.category, p.brand,
       CAST(SUM(s.quantity) AS BIGINT) AS daily_quantity,
       SUM(s.revenue) AS daily_revenue,
       COUNT(*) AS daily_transactions,
       COUNT(DISTINCT NULLIF(s.customer_id, '')) AS daily_customers,
       AVG(s.unit_price) AS avg_unit_price,
       SUM(s.revenue) / COUNT(*) AS avg_transaction_value,
       CASE WHEN COUNT(DISTINCT NULLIF(s.customer_id, '')) = 0 THEN NULL
            ELSE SUM(s.revenue) / COUNT(DISTINCT NULLIF(s.customer_id, '')) END AS revenue_per_customer
FROM s LEFT JOIN dim_store st ON s.store_key = st.store_key
       LEFT JOIN dim_product p ON s.product_key = p.product_key
GROUP BY 1, 2, 3, 4, 5, 6
