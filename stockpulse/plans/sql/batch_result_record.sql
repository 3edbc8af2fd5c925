WITH s AS (SELECT DISTINCT * FROM fact_sales),
p AS (SELECT product_key, SUM(revenue) AS rev, DENSE_RANK() OVER (ORDER BY SUM(revenue) DESC) AS r FROM s GROUP BY product_key),
st AS (SELECT store_key, SUM(revenue) AS rev, DENSE_RANK() OVER (ORDER BY SUM(revenue) DESC) AS r FROM s GROUP BY store_key),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store_key, product_key ORDER BY last_updated DESC, inventory_id DESC) AS rn
  FROM fact_inventory) WHERE rn = 1)
SELECT 'DAILY_REPORT' AS period, (SELECT SUM(revenue) FROM s) AS total_revenue, (SELECT COUNT(DISTINCT sale_id) FROM s) AS total_transactions,
  (SELECT list(product_key ORDER BY rev DESC, product_key) FROM p WHERE r <= 10) AS top_product_keys,
  (SELECT list(store_key ORDER BY rev DESC, store_key) FROM st WHERE r <= 5) AS top_store_keys,
  (SELECT COUNT(*) FROM l WHERE quantity_on_hand <= reorder_point) AS low_stock_items,
  (SELECT COUNT(*) FROM l WHERE quantity_on_hand <= 0) AS out_of_stock_items
