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
m2 AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v
      FROM broker_messages WHERE topic IN ('inventory-updates')),
o2 AS (SELECT * FROM m2 WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
moves AS (SELECT topic, "partition", "offset",
       CASE WHEN json_type(v, '$.inventory_id') = 'VARCHAR' THEN json_extract_string(v, '$.inventory_id') END AS inventory_id,
       CASE WHEN json_type(v, '$.store_id') = 'VARCHAR' THEN json_extract_string(v, '$.store_id') END AS store_id,
       CASE WHEN json_type(v, '$.product_id') = 'VARCHAR' THEN json_extract_string(v, '$.product_id') END AS product_id,
       CASE WHEN json_type(v, '$.quantity_change') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.quantity_change') AS INTEGER) END AS quantity_change,
       CASE WHEN json_type(v, '$.new_quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.new_quantity') AS INTEGER) END AS current_stock,
       CASE WHEN json_type(v, '$.previous_quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.previous_quantity') AS INTEGER) END AS previous_quantity,
       CASE WHEN json_type(v, '$.reason') = 'VARCHAR' THEN json_extract_string(v, '$.reason') END AS reason,
       TRY_CAST(CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS TIMESTAMP) AS update_timestamp,
       "timestamp" AS broker_timestamp
  FROM o2 WHERE (json_type(v, '$.inventory_id') IS NOT NULL AND json_type(v, '$.inventory_id') <> 'NULL')),
a AS (SELECT 'SALES' AS event_type, sale_timestamp AS et, broker_timestamp AS bt FROM sales
      UNION ALL SELECT 'INVENTORY', update_timestamp, broker_timestamp FROM moves)
SELECT event_type, COUNT(*) AS total_events, COUNT(*) AS valid_payloads, 0 AS empty_payloads,
  MIN(et) AS earliest_event, MAX(et) AS latest_event, AVG((epoch_us(bt) - epoch_us(et)) / 1e6) AS avg_processing_lag_seconds
FROM a WHERE et >= TIMESTAMP '2026-03-31 00:00:00' GROUP BY event_type
