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
r AS (SELECT * FROM sales WHERE sale_timestamp >= TIMESTAMP '2026-03-31 23:00:00'),
c AS (SELECT store_id, COUNT(*) AS n, MIN(sale_timestamp) AS f, MAX(sale_timestamp) AS l FROM r GROUP BY store_id)
SELECT s.store_id, COALESCE(c.n, 0) AS sale_count, c.f AS first_record, c.l AS last_record, COALESCE(c.n, 0) = 0 AS missing
FROM (SELECT DISTINCT store_id FROM dim_store WHERE store_id IS NOT NULL) s LEFT JOIN c ON s.store_id = c.store_id
