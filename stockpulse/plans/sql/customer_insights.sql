WITH s AS (SELECT DISTINCT * FROM fact_sales
           WHERE date_key >= DATE '2026-04-01' - INTERVAL 90 DAY AND customer_id <> '')
SELECT customer_id, COUNT(DISTINCT date_key) AS shopping_days, SUM(revenue) AS total_spent,
       AVG(revenue) AS avg_transaction_value, COUNT(DISTINCT product_key) AS unique_products_purchased
FROM s GROUP BY customer_id HAVING SUM(revenue) > 100
