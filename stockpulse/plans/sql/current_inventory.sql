WITH i AS (SELECT DISTINCT * FROM fact_inventory),
m AS (SELECT store_key, product_key, MAX(last_updated) AS mx FROM i GROUP BY 1, 2)
SELECT i.*, CASE WHEN quantity_on_hand <= safety_stock THEN 'CRITICAL'
                 WHEN quantity_on_hand <= reorder_point THEN 'LOW' ELSE 'NORMAL' END AS stock_status
FROM i JOIN m ON i.store_key = m.store_key AND i.product_key = m.product_key AND i.last_updated = m.mx
