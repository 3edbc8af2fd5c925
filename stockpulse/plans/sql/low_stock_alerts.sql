WITH i AS (SELECT DISTINCT * FROM fact_inventory),
m AS (SELECT store_key, product_key, MAX(last_updated) AS mx FROM i GROUP BY 1, 2),
c AS (SELECT i.* FROM i JOIN m ON i.store_key = m.store_key AND i.product_key = m.product_key
      AND i.last_updated = m.mx)
SELECT c.inventory_id, st.store_name, p.product_name, p.category, c.quantity_on_hand,
       c.reorder_point, c.safety_stock,
       CASE WHEN c.quantity_on_hand <= c.safety_stock THEN 'CRITICAL' ELSE 'WARNING' END AS alert_level,
       c.last_updated
FROM c JOIN dim_store st ON c.store_key = st.store_key
       JOIN dim_product p ON c.product_key = p.product_key
WHERE c.quantity_on_hand <= c.reorder_point
