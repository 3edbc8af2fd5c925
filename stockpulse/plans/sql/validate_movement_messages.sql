WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v
      FROM broker_messages WHERE topic IN ('inventory-updates')),
o AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
c AS (SELECT topic, "partition", "offset", CASE WHEN json_type(v, '$.inventory_id') IS NULL THEN 'missing_inventory_id'
     WHEN NOT (json_type(v, '$.inventory_id') = 'VARCHAR') THEN 'type_inventory_id'
     WHEN json_type(v, '$.store_id') IS NULL THEN 'missing_store_id'
     WHEN NOT (json_type(v, '$.store_id') = 'VARCHAR') THEN 'type_store_id'
     WHEN json_type(v, '$.product_id') IS NULL THEN 'missing_product_id'
     WHEN NOT (json_type(v, '$.product_id') = 'VARCHAR') THEN 'type_product_id'
     WHEN json_type(v, '$.quantity_change') IS NULL THEN 'missing_quantity_change'
     WHEN NOT (json_type(v, '$.quantity_change') IN ('BIGINT', 'UBIGINT')) THEN 'type_quantity_change'
     WHEN json_type(v, '$.new_quantity') IS NULL THEN 'missing_new_quantity'
     WHEN NOT (json_type(v, '$.new_quantity') IN ('BIGINT', 'UBIGINT')) THEN 'type_new_quantity'
     WHEN json_type(v, '$.reason') IS NULL THEN 'missing_reason'
     WHEN NOT (json_type(v, '$.reason') = 'VARCHAR') THEN 'type_reason'
     WHEN json_type(v, '$.timestamp') IS NULL THEN 'missing_timestamp'
     WHEN NOT (json_type(v, '$.timestamp') = 'VARCHAR') THEN 'type_timestamp'
     WHEN TRY_CAST(json_extract_string(v, '$.new_quantity') AS BIGINT) < 0 THEN 'bad_new_quantity' END AS error, CASE WHEN json_type(v, '$.reason') = 'VARCHAR' THEN json_extract_string(v, '$.reason') END AS reason FROM o)
SELECT topic, "partition", "offset", error IS NULL AS is_valid, error,
  (error IS NULL AND (reason IS NULL OR reason NOT IN ('sale', 'receipt', 'adjustment', 'damage', 'theft', 'return'))) AS unusual_reason FROM c
