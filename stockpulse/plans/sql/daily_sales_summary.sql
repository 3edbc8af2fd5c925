WITH s AS (SELECT DISTINCT * FROM fact_sales)
SELECT date_key, store_key, product_key,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       SUM(revenue) AS total_revenue, SUM(profit) AS total_profit,
       COUNT(DISTINCT sale_id) AS transaction_count
FROM s GROUP BY date_key, store_key, product_key
