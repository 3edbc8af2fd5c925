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
  FROM o WHERE (json_type(v, '$.inventory_id') IS NOT NULL AND json_type(v, '$.inventory_id') <> 'NULL')),
d AS (SELECT *, LAG(current_stock) OVER (PARTITION BY store_id, product_id ORDER BY update_timestamp, inventory_id, "partition", "offset") AS prev_stock
  FROM snaps WHERE update_timestamp IS NOT NULL AND current_stock IS NOT NULL),
r AS (SELECT *, current_stock - prev_stock AS stock_change,
  CASE WHEN prev_stock > 0 THEN (current_stock - prev_stock) * 100.0 / prev_stock ELSE 0.0 END AS stock_change_rate FROM d),
k AS (SELECT *, CASE WHEN current_stock <= 0 THEN 'CRITICAL_OUT_OF_STOCK' WHEN current_stock <= reorder_point THEN 'LOW_STOCK_ALERT'
  WHEN stock_change_rate < -50 THEN 'RAPID_DEPLETION' WHEN current_stock > maximum_stock THEN 'OVERSTOCKED' END AS alert_type FROM r),
alerts AS (SELECT "partition", "offset", inventory_id AS alert_id, alert_type,
  CASE alert_type WHEN 'CRITICAL_OUT_OF_STOCK' THEN 'CRITICAL' WHEN 'LOW_STOCK_ALERT' THEN 'HIGH' WHEN 'RAPID_DEPLETION' THEN 'MEDIUM' ELSE 'LOW' END AS alert_severity,
  store_id, product_id, current_stock AS current_value, reorder_point AS threshold_value, prev_stock, stock_change, stock_change_rate,
  'Inventory alert: ' || alert_type || ' - Current stock: ' || current_stock || ', Reorder point: ' || COALESCE(CAST(reorder_point AS VARCHAR), 'null') AS alert_message,
  update_timestamp AS alert_timestamp
FROM k WHERE alert_type IS NOT NULL)
SELECT a."partition", a."offset", a.alert_id, st.store_name, p.product_name, a.alert_type, a.alert_severity,
  a.current_value AS current_stock, a.prev_stock, a.stock_change, a.stock_change_rate, a.alert_timestamp
FROM alerts a JOIN dim_store st ON a.store_id = st.store_id JOIN dim_product p ON p.sku = a.product_id
WHERE a.alert_timestamp >= TIMESTAMP '2026-03-31 23:00:00'
ORDER BY CASE a.alert_severity WHEN 'CRITICAL' THEN 5 WHEN 'HIGH' THEN 4 WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 2 WHEN 'INFO' THEN 1 ELSE 0 END DESC, a.alert_timestamp DESC, a.alert_id
