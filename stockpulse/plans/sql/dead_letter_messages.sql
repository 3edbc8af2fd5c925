WITH m AS (SELECT DISTINCT topic, "partition", "offset", value, TRY(decode(value)) AS v
  FROM broker_messages WHERE topic IN ('sales-transactions', 'inventory-updates'))
SELECT topic, "partition", "offset", v AS raw_value,
       CASE WHEN value IS NULL THEN 'null value' WHEN trim(v) = '' THEN 'empty value'
            WHEN NOT json_valid(v) THEN 'invalid JSON' ELSE 'JSON value is not an object' END AS parse_error
FROM m WHERE v IS NULL OR NOT json_valid(v) OR json_type(v) <> 'OBJECT'
