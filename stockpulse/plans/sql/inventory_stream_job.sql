WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v
      FROM broker_messages WHERE topic IN ('inventory-updates')),
o AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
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
  FROM o WHERE (json_type(v, '$.inventory_id') IS NOT NULL AND json_type(v, '$.inventory_id') <> 'NULL') AND json_type(v, '$.update_timestamp') IS NOT NULL),
d AS (SELECT * FROM snaps WHERE update_timestamp IS NOT NULL),
x AS (SELECT *, time_bucket(INTERVAL '2 minutes', update_timestamp) - INTERVAL (k * 2) MINUTE AS window_start
  FROM d, range(0, 5) t(k)),
sw AS (SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, store_id, product_id,
  arg_max_null(current_stock, (update_timestamp, inventory_id, "offset")) AS latest_stock,
  arg_max_null(minimum_stock, (update_timestamp, inventory_id, "offset")) AS min_stock,
  arg_max_null(maximum_stock, (update_timestamp, inventory_id, "offset")) AS max_stock,
  arg_max_null(reorder_point, (update_timestamp, inventory_id, "offset")) AS reorder_level,
  COUNT(*) AS update_count, MIN(current_stock) AS min_observed_stock, MAX(current_stock) AS max_observed_stock
  FROM x GROUP BY window_start, store_id, product_id),
sm AS (SELECT *, CASE WHEN latest_stock <= 0 THEN 'OUT_OF_STOCK' WHEN latest_stock <= reorder_level THEN 'LOW_STOCK' ELSE 'IN_STOCK' END AS stock_status,
  CASE WHEN max_stock = 0 THEN NULL ELSE latest_stock * 100.0 / max_stock END AS stock_percentage FROM sw)
SELECT * FROM sm
