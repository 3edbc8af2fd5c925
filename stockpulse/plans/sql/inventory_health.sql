WITH i AS (SELECT DISTINCT * FROM fact_inventory),
m AS (SELECT store_key, product_key, MAX(last_updated) AS mx FROM i GROUP BY 1, 2),
c AS (SELECT i.*, CASE WHEN quantity_on_hand <= safety_stock THEN 'CRITICAL'
                       WHEN quantity_on_hand <= reorder_point THEN 'LOW' ELSE 'NORMAL' END AS st
      FROM i JOIN m ON i.store_key = m.store_key AND i.product_key = m.product_key
      AND i.last_updated = m.mx)
SELECT s.store_name, COUNT(*) AS total_products, COUNT(*) FILTER (WHERE st = 'LOW') AS low_stock,
       COUNT(*) FILTER (WHERE st = 'CRITICAL') AS critical_stock
FROM c JOIN dim_store s ON c.store_key = s.store_key
GROUP BY s.store_name
