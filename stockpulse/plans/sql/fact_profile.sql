SELECT 'fact_sales' AS table_name, COUNT(*) AS row_count, COUNT(DISTINCT sale_id) AS distinct_ids,
       MIN(transaction_time) AS earliest, MAX(transaction_time) AS latest,
       AVG(revenue) AS avg_value FROM fact_sales
UNION ALL
SELECT 'fact_inventory', COUNT(*), COUNT(DISTINCT inventory_id), MIN(last_updated),
       MAX(last_updated), AVG(quantity_on_hand) FROM fact_inventory
