SELECT 'fact_sales' AS table_name, strftime(date_key, '%Y%m') AS yyyymm, COUNT(*) AS row_count,
       MIN(date_key) AS min_date, MAX(date_key) AS max_date FROM fact_sales GROUP BY 2
UNION ALL
SELECT 'fact_inventory', strftime(date_key, '%Y%m'), COUNT(*), MIN(date_key), MAX(date_key)
FROM fact_inventory GROUP BY 2
