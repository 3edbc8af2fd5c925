WITH s AS (SELECT DISTINCT * FROM fact_sales),
g AS (SELECT CAST(timezone('UTC', transaction_time) AS DATE) d, store_key, product_key, COUNT(DISTINCT NULLIF(customer_id, '')) AS c FROM s GROUP BY 1, 2, 3),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store_key, product_key ORDER BY last_updated DESC, inventory_id DESC) AS rn
  FROM fact_inventory) WHERE rn = 1),
k AS (SELECT l.store_key, p.category, p.brand, 100.0 * COUNT(*) FILTER (WHERE quantity_on_hand <= 0) / COUNT(*) AS oos,
  100.0 * COUNT(*) FILTER (WHERE quantity_on_hand <= reorder_point) / COUNT(*) AS low
  FROM l LEFT JOIN dim_product p ON l.product_key = p.product_key GROUP BY 1, 2, 3),
pr AS (SELECT product_key, DENSE_RANK() OVER (ORDER BY SUM(revenue) DESC) AS r FROM s GROUP BY product_key),
sr AS (SELECT store_key, DENSE_RANK() OVER (ORDER BY SUM(revenue) DESC) AS r FROM s GROUP BY store_key),
t AS (SELECT SUM(revenue) AS total_revenue, COUNT(DISTINCT sale_id) AS total_transactions,
  COUNT(DISTINCT NULLIF(customer_id, '')) AS distinct_customers FROM s),
c AS (SELECT CAST(SUM(c) AS BIGINT) AS total_customers FROM g)
SELECT t.total_revenue, t.total_transactions, c.total_customers, t.distinct_customers,
  CASE WHEN t.total_transactions = 0 THEN 0 ELSE CAST(t.total_revenue AS DOUBLE) / t.total_transactions END AS revenue_per_transaction,
  CASE WHEN c.total_customers = 0 THEN 0 ELSE CAST(t.total_revenue AS DOUBLE) / c.total_customers END AS revenue_per_customer,
  (SELECT AVG(oos) FROM k) AS avg_out_of_stock_rate, (SELECT AVG(low) FROM k) AS avg_low_stock_rate,
  (SELECT COUNT(*) FROM pr WHERE r <= 10) AS top_products_count, (SELECT COUNT(*) FROM sr WHERE r <= 5) AS top_stores_count
FROM t, c
