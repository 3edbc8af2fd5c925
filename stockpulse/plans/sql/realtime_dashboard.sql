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
k AS (SELECT store_id, product_id, COUNT(DISTINCT customer_id) AS unique_customers, AVG(unit_price) AS avg_unit_price FROM d GROUP BY store_id, product_id)
SELECT w.store_id, w.product_id, CAST(SUM(total_quantity) AS BIGINT) AS total_quantity, SUM(total_revenue) AS total_revenue,
  CAST(SUM(transaction_count) AS BIGINT) AS transaction_count, ANY_VALUE(k.unique_customers) AS unique_customers,
  ANY_VALUE(k.avg_unit_price) AS avg_unit_price, MAX(window_start) AS last_window_start
FROM sw w LEFT JOIN k ON w.store_id IS NOT DISTINCT FROM k.store_id AND w.product_id IS NOT DISTINCT FROM k.product_id
GROUP BY w.store_id, w.product_id
