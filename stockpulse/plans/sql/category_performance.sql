WITH s AS (SELECT DISTINCT * FROM fact_sales WHERE date_key >= DATE '2026-04-01' - INTERVAL 30 DAY)
SELECT p.category, p.sub_category, COUNT(DISTINCT s.store_key) AS stores_selling,
       COUNT(DISTINCT NULLIF(customer_id, '')) AS unique_customers,
       CAST(SUM(quantity) AS BIGINT) AS total_units_sold, SUM(revenue) AS total_revenue,
       SUM(profit) AS total_profit,
       CASE WHEN SUM(revenue) = 0 THEN NULL
            ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(revenue) AS DOUBLE) * 100 END AS profit_margin_pct,
       AVG(quantity) AS avg_units_per_transaction, COUNT(*) AS total_transactions
FROM s JOIN dim_product p ON s.product_key = p.product_key
GROUP BY 1, 2
ORDER BY total_revenue DESC
