WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v
      FROM broker_messages WHERE topic IN ('sales-transactions')),
o AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
sales AS (SELECT topic, "partition", "offset",
       CASE WHEN json_type(v, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(v, '$.transaction_id') END AS sale_id,
       CASE WHEN json_type(v, '$.store_id') = 'VARCHAR' THEN json_extract_string(v, '$.store_id') END AS store_id,
       CASE WHEN json_type(v, '$.product_id') = 'VARCHAR' THEN json_extract_string(v, '$.product_id') END AS product_id,
       CASE WHEN json_type(v, '$.customer_id') = 'VARCHAR' THEN json_extract_string(v, '$.customer_id') END AS customer_id,
       CASE WHEN json_type(v, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.quantity') AS INTEGER) END AS quantity,
       CASE WHEN json_type(v, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(v, '$.unit_price') AS DOUBLE) END AS unit_price,
       CASE WHEN json_type(v, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(v, '$.total_amount') AS DOUBLE) END AS total_amount,
       TRY_CAST(CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS TIMESTAMP) AS sale_timestamp,
       CASE WHEN json_type(v, '$.payment_method') = 'VARCHAR' THEN json_extract_string(v, '$.payment_method') END AS payment_method,
       CASE WHEN json_type(v, '$.store_region') = 'VARCHAR' THEN json_extract_string(v, '$.store_region') END AS store_region,
       CASE WHEN json_type(v, '$.product_category') = 'VARCHAR' THEN json_extract_string(v, '$.product_category') END AS product_category,
       "timestamp" AS broker_timestamp
  FROM o WHERE (json_type(v, '$.transaction_id') IS NOT NULL AND json_type(v, '$.transaction_id') <> 'NULL')),
d AS (SELECT * FROM sales WHERE sale_timestamp IS NOT NULL),
x AS (SELECT *, time_bucket(INTERVAL '1 minutes', sale_timestamp) - INTERVAL (k * 1) MINUTE AS window_start
  FROM d, range(0, 5) t(k)),
sw AS (SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, store_id, product_id, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
  SUM(total_amount) AS total_revenue, AVG(unit_price) AS avg_unit_price, COUNT(*) AS transaction_count
  FROM x GROUP BY window_start, store_id, product_id),
m2 AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v
      FROM broker_messages WHERE topic IN ('inventory-updates')),
o2 AS (SELECT * FROM m2 WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
snaps AS (SELECT topic, "partition", "offset",
       CASE WHEN json_type(v, '$.inventory_id') = 'VARCHAR' THEN json_extract_string(v, '$.inventory_id') END AS inventory_id,
       CASE WHEN json_type(v, '$.store_id') = 'VARCHAR' THEN json_extract_string(v, '$.store_id') END AS store_id,
       CASE WHEN json_type(v, '$.product_id') = 'VARCHAR' THEN json_extract_string(v, '$.product_id') END AS product_id,
       CASE WHEN json_type(v, '$.current_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.current_stock') AS INTEGER) END AS current_stock,
       CASE WHEN json_type(v, '$.minimum_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.minimum_stock') AS INTEGER) END AS minimum_stock,
       CASE WHEN json_type(v, '$.maximum_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.maximum_stock') AS INTEGER) END AS maximum_stock,
       CASE WHEN json_type(v, '$.reorder_point') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.reorder_point') AS INTEGER) END AS reorder_point,
       TRY_CAST(CASE WHEN json_type(v, '$.last_restock_date') = 'VARCHAR' THEN json_extract_string(v, '$.last_restock_date') END AS TIMESTAMP) AS last_restock_date,
       TRY_CAST(CASE WHEN json_type(v, '$.next_restock_date') = 'VARCHAR' THEN json_extract_string(v, '$.next_restock_date') END AS TIMESTAMP) AS next_restock_date,
       TRY_CAST(CASE WHEN json_type(v, '$.update_timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.update_timestamp') END AS TIMESTAMP) AS update_timestamp,
       "timestamp" AS broker_timestamp
  FROM o2 WHERE (json_type(v, '$.inventory_id') IS NOT NULL AND json_type(v, '$.inventory_id') <> 'NULL') AND json_type(v, '$.update_timestamp') IS NOT NULL),
d2 AS (SELECT * FROM snaps WHERE update_timestamp IS NOT NULL),
x2 AS (SELECT *, time_bucket(INTERVAL '2 minutes', update_timestamp) - INTERVAL (k * 2) MINUTE AS window_start
  FROM d2, range(0, 5) t(k)),
sw2 AS (SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, store_id, product_id,
  arg_max_null(current_stock, (update_timestamp, inventory_id, "offset")) AS latest_stock,
  arg_max_null(minimum_stock, (update_timestamp, inventory_id, "offset")) AS min_stock,
  arg_max_null(maximum_stock, (update_timestamp, inventory_id, "offset")) AS max_stock,
  arg_max_null(reorder_point, (update_timestamp, inventory_id, "offset")) AS reorder_level,
  COUNT(*) AS update_count, MIN(current_stock) AS min_observed_stock, MAX(current_stock) AS max_observed_stock
  FROM x2 GROUP BY window_start, store_id, product_id),
sm AS (SELECT *, CASE WHEN latest_stock <= 0 THEN 'OUT_OF_STOCK' WHEN latest_stock <= reorder_level THEN 'LOW_STOCK' ELSE 'IN_STOCK' END AS stock_status,
  CASE WHEN max_stock = 0 THEN NULL ELSE latest_stock * 100.0 / max_stock END AS stock_percentage FROM sw2),
c AS (SELECT
  (SELECT COUNT(*) FROM sw WHERE store_id IS NULL OR trim(store_id) = '') + (SELECT COUNT(*) FROM sm WHERE store_id IS NULL OR trim(store_id) = '') AS missing_store,
  (SELECT COUNT(*) FROM sw WHERE total_quantity < 0) + (SELECT COUNT(*) FROM sm WHERE latest_stock < 0) AS negative_quantity,
  (SELECT COUNT(*) FROM sm WHERE stock_status IS NULL OR stock_status NOT IN ('OUT_OF_STOCK', 'LOW_STOCK', 'IN_STOCK')) AS unknown_status,
  (SELECT COUNT(*) FROM sw WHERE window_start > window_end OR window_start > TIMESTAMP '2026-04-02 00:00:00')
  + (SELECT COUNT(*) FROM sm WHERE window_start > window_end OR window_start > TIMESTAMP '2026-04-02 00:00:00') AS bad_window)
SELECT 'missing_store' AS check_name, CAST(missing_store AS BIGINT) AS violations, missing_store = 0 AS passed FROM c
UNION ALL SELECT 'negative_quantity', CAST(negative_quantity AS BIGINT), negative_quantity = 0 FROM c
UNION ALL SELECT 'unknown_status', CAST(unknown_status AS BIGINT), unknown_status = 0 FROM c
UNION ALL SELECT 'bad_window', CAST(bad_window AS BIGINT), bad_window = 0 FROM c
