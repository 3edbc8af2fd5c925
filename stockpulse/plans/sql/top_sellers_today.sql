WITH s AS (SELECT DISTINCT * FROM fact_sales
           WHERE transaction_time >= TIMESTAMPTZ '2026-03-31 00:00:00+00')
SELECT p.product_name, COUNT(*) AS transactions, SUM(revenue) AS revenue
FROM s JOIN dim_product p ON s.product_key = p.product_key
GROUP BY p.product_name
ORDER BY revenue DESC, product_name COLLATE "C"
LIMIT 10
