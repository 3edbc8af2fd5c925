WITH l AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store_key, product_key
                 ORDER BY last_updated DESC, inventory_id DESC) AS rn
                 FROM (SELECT DISTINCT * FROM fact_inventory)) WHERE rn = 1)
SELECT l.store_key, p.category, p.brand,
       CAST(SUM(quantity_on_hand) AS BIGINT) AS total_stock,
       COUNT(*) FILTER (WHERE quantity_on_hand <= 0) AS out_of_stock_items,
       COUNT(*) FILTER (WHERE quantity_on_hand <= reorder_point) AS low_stock_items,
       AVG(quantity_on_hand) AS avg_stock_level,
       COUNT(*) AS total_products,
       100.0 * COUNT(*) FILTER (WHERE quantity_on_hand <= 0) / COUNT(*) AS out_of_stock_rate,
       100.0 * COUNT(*) FILTER (WHERE quantity_on_hand <= reorder_point) / COUNT(*) AS low_stock_rate
FROM l LEFT JOIN dim_product p ON l.product_key = p.product_key
GROUP BY 1, 2, 3
