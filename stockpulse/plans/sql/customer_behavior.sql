WITH s AS (SELECT DISTINCT * FROM fact_sales
           WHERE date_key >= DATE '2026-04-01' - INTERVAL 90 DAY AND customer_id <> '')
SELECT customer_id, COUNT(DISTINCT date_key) AS shopping_days,
       CAST(SUM(quantity) AS BIGINT) AS total_items_purchased, SUM(revenue) AS total_spent,
       AVG(revenue) AS avg_transaction_value, MIN(transaction_time) AS first_purchase_date,
       MAX(transaction_time) AS last_purchase_date, COUNT(DISTINCT store_key) AS stores_visited,
       COUNT(DISTINCT product_key) AS unique_products_purchased,
       list_sort(list_distinct(list(payment_method))) AS payment_methods_used
FROM s GROUP BY customer_id HAVING SUM(revenue) > 0
