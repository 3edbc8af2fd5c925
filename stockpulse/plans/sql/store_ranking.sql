WITH s AS (SELECT DISTINCT * FROM fact_sales),
a AS (
  SELECT s.store_key, st.store_name, st.region, st.square_footage,
         SUM(revenue) AS total_revenue, COUNT(*) AS total_transactions,
         COUNT(DISTINCT NULLIF(customer_id, '')) AS unique_customers,
         CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold
  FROM s LEFT JOIN dim_store st ON s.store_key = st.store_key
  GROUP BY 1, 2, 3, 4),
b AS (
  SELECT *, total_revenue / total_transactions AS avg_transaction_value,
         CASE WHEN unique_customers = 0 THEN NULL ELSE total_revenue / unique_customers END AS revenue_per_customer,
         CASE WHEN unique_customers = 0 THEN NULL ELSE total_transactions / unique_customers END AS transactions_per_customer,
         CASE WHEN square_footage = 0 THEN NULL ELSE CAST(total_revenue AS DOUBLE) / square_footage END AS revenue_per_sqft
  FROM a)
SELECT *, CAST(DENSE_RANK() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(DENSE_RANK() OVER (ORDER BY revenue_per_sqft DESC NULLS LAST) AS INTEGER) AS efficiency_rank,
       (200 - DENSE_RANK() OVER (ORDER BY total_revenue DESC)
            - DENSE_RANK() OVER (ORDER BY revenue_per_sqft DESC NULLS LAST)) / 2.0 AS overall_score
FROM b
