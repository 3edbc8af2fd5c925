WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v, TRY(decode(key)) AS key_text
      FROM broker_messages WHERE topic IN ('sales-transactions', 'inventory-updates')),
o AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT')
SELECT topic, "partition", "offset", "timestamp" AS broker_timestamp, key_text AS message_key,
  CASE WHEN topic = 'sales-transactions' THEN json_extract_string(v, '$.sale_id') ELSE json_extract_string(v, '$.inventory_id') END AS sale_or_inventory_id,
  json_extract_string(v, '$.product_id') AS product_id, json_extract_string(v, '$.store_id') AS store_id,
  json_extract_string(v, '$.quantity') AS quantity,
  CASE WHEN topic = 'sales-transactions' THEN json_extract_string(v, '$.price') END AS price,
  json_extract_string(v, '$.timestamp') AS event_time
FROM o
