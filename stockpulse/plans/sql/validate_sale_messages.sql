WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v
      FROM broker_messages WHERE topic IN ('sales-transactions')),
o AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
c AS (SELECT topic, "partition", "offset", CASE WHEN json_type(v, '$.transaction_id') IS NULL THEN 'missing_transaction_id'
     WHEN NOT (json_type(v, '$.transaction_id') = 'VARCHAR') THEN 'type_transaction_id'
     WHEN json_type(v, '$.store_id') IS NULL THEN 'missing_store_id'
     WHEN NOT (json_type(v, '$.store_id') = 'VARCHAR') THEN 'type_store_id'
     WHEN json_type(v, '$.product_id') IS NULL THEN 'missing_product_id'
     WHEN NOT (json_type(v, '$.product_id') = 'VARCHAR') THEN 'type_product_id'
     WHEN json_type(v, '$.quantity') IS NULL THEN 'missing_quantity'
     WHEN NOT (json_type(v, '$.quantity') IN ('BIGINT', 'UBIGINT')) THEN 'type_quantity'
     WHEN json_type(v, '$.unit_price') IS NULL THEN 'missing_unit_price'
     WHEN NOT (json_type(v, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 'type_unit_price'
     WHEN json_type(v, '$.total_amount') IS NULL THEN 'missing_total_amount'
     WHEN NOT (json_type(v, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 'type_total_amount'
     WHEN json_type(v, '$.timestamp') IS NULL THEN 'missing_timestamp'
     WHEN NOT (json_type(v, '$.timestamp') = 'VARCHAR') THEN 'type_timestamp'
     WHEN json_type(v, '$.customer_id') IS NULL THEN 'missing_customer_id'
     WHEN NOT (json_type(v, '$.customer_id') = 'VARCHAR') THEN 'type_customer_id'
     WHEN json_type(v, '$.payment_method') IS NULL THEN 'missing_payment_method'
     WHEN NOT (json_type(v, '$.payment_method') = 'VARCHAR') THEN 'type_payment_method'
     WHEN TRY_CAST(json_extract_string(v, '$.quantity') AS BIGINT) <= 0 THEN 'bad_quantity'
     WHEN CAST(json_extract_string(v, '$.unit_price') AS DOUBLE) <= 0 THEN 'bad_unit_price'
     WHEN abs(CAST(json_extract_string(v, '$.total_amount') AS DOUBLE) - TRY_CAST(json_extract_string(v, '$.quantity') AS BIGINT) * CAST(json_extract_string(v, '$.unit_price') AS DOUBLE)) > 0.01 THEN 'total_mismatch' END AS error FROM o)
SELECT topic, "partition", "offset", error IS NULL AS is_valid, error FROM c
