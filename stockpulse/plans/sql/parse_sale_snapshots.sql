WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v
      FROM broker_messages WHERE topic IN ('sales-transactions')),
o AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT')
SELECT topic, "partition", "offset",
       CASE WHEN json_type(v, '$.sale_id') = 'VARCHAR' THEN json_extract_string(v, '$.sale_id') END AS sale_id,
       CASE WHEN json_type(v, '$.store_id') = 'VARCHAR' THEN json_extract_string(v, '$.store_id') END AS store_id,
       CASE WHEN json_type(v, '$.product_id') = 'VARCHAR' THEN json_extract_string(v, '$.product_id') END AS product_id,
       CASE WHEN json_type(v, '$.customer_id') = 'VARCHAR' THEN json_extract_string(v, '$.customer_id') END AS customer_id,
       CASE WHEN json_type(v, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.quantity') AS INTEGER) END AS quantity,
       CASE WHEN json_type(v, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(v, '$.unit_price') AS DOUBLE) END AS unit_price,
       CASE WHEN json_type(v, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(v, '$.total_amount') AS DOUBLE) END AS total_amount,
       TRY_CAST(CASE WHEN json_type(v, '$.sale_timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.sale_timestamp') END AS TIMESTAMP) AS sale_timestamp,
       CASE WHEN json_type(v, '$.payment_method') = 'VARCHAR' THEN json_extract_string(v, '$.payment_method') END AS payment_method,
       CASE WHEN json_type(v, '$.promotion_id') = 'VARCHAR' THEN json_extract_string(v, '$.promotion_id') END AS promotion_id,
       "timestamp" AS broker_timestamp
FROM o WHERE (json_type(v, '$.sale_id') IS NOT NULL AND json_type(v, '$.sale_id') <> 'NULL')
