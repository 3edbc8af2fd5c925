WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v
      FROM broker_messages WHERE topic IN ('inventory-updates')),
o AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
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
  FROM o WHERE (json_type(v, '$.inventory_id') IS NOT NULL AND json_type(v, '$.inventory_id') <> 'NULL'))
SELECT * FROM moves
