SELECT inventory_id, date_key, product_key, store_key, quantity_on_hand, reorder_point,
       safety_stock, last_updated
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store_key, product_key
                                   ORDER BY last_updated DESC, inventory_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM fact_inventory))
WHERE rn = 1
