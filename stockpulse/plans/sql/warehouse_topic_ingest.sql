WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v
      FROM broker_messages WHERE topic IN ('sales-transactions')),
o AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT')
SELECT CASE WHEN json_type(v, '$.sale_id') = 'VARCHAR' THEN json_extract_string(v, '$.sale_id') END AS sale_id, CAST(TRY_CAST(CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS TIMESTAMP) AS DATE) AS date_key, CASE WHEN json_type(v, '$.product_id') = 'VARCHAR' THEN json_extract_string(v, '$.product_id') END AS product_key,
  CASE WHEN json_type(v, '$.store_id') = 'VARCHAR' THEN json_extract_string(v, '$.store_id') END AS store_key, CASE WHEN json_type(v, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.quantity') AS INTEGER) END AS quantity,
  CAST(round(CASE WHEN json_type(v, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(v, '$.price') AS DECIMAL(20,6)) END, 2) AS DECIMAL(10,2)) AS revenue,
  CAST(0 AS DECIMAL(10,2)) AS cost,
  CAST(round(CASE WHEN json_type(v, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(v, '$.price') AS DECIMAL(20,6)) END, 2) AS DECIMAL(10,2)) AS profit,
  TRY_CAST(CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS TIMESTAMP) AS transaction_time, '' AS customer_id, 'cash' AS payment_method
FROM o WHERE (json_type(v, '$.sale_id') IS NOT NULL AND json_type(v, '$.sale_id') <> 'NULL') AND json_type(v, '$.price') IS NOT NULL
