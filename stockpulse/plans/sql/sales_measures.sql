WITH s AS (SELECT DISTINCT * FROM fact_sales)
SELECT date_key, SUM(revenue) AS total_revenue, COUNT(*) AS total_transactions,
       COUNT(DISTINCT NULLIF(customer_id, '')) AS total_customers,
       CASE WHEN SUM(revenue) = 0 THEN NULL
            ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(revenue) AS DOUBLE) END AS profit_margin,
       AVG(revenue) AS avg_transaction_value
FROM s GROUP BY date_key
