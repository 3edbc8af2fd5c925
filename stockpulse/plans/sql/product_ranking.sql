WITH s AS (SELECT DISTINCT * FROM fact_sales),
a AS (
  SELECT s.product_key, p.product_name, p.category, p.brand,
         CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold, SUM(revenue) AS total_revenue,
         COUNT(*) AS total_transactions,
         COUNT(DISTINCT NULLIF(customer_id, '')) AS unique_customers,
         AVG(s.unit_price) AS avg_selling_price,
         CAST(timezone('UTC', MIN(transaction_time)) AS DATE) AS first_sale_date,
         CAST(timezone('UTC', MAX(transaction_time)) AS DATE) AS last_sale_date
  FROM s LEFT JOIN dim_product p ON s.product_key = p.product_key
  GROUP BY 1, 2, 3, 4)
SELECT *, total_quantity_sold / total_transactions AS avg_quantity_per_transaction,
       total_revenue / total_transactions AS revenue_per_transaction,
       unique_customers / 1000.0 * 100 AS customer_penetration_rate,
       CAST(DENSE_RANK() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(DENSE_RANK() OVER (ORDER BY total_quantity_sold DESC) AS INTEGER) AS quantity_rank,
       (200 - DENSE_RANK() OVER (ORDER BY total_revenue DESC)
            - DENSE_RANK() OVER (ORDER BY total_quantity_sold DESC)) / 2.0 AS performance_score
FROM a
