WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v
      FROM broker_messages WHERE topic IN ('sales-transactions', 'inventory-updates')),
o AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT')
SELECT topic, "partition", "offset", v AS value FROM o
WHERE (topic = 'sales-transactions' AND json_type(v, '$.transaction_id') IS NOT NULL AND json_type(v, '$.store_id') IS NOT NULL AND json_type(v, '$.product_id') IS NOT NULL AND json_type(v, '$.quantity') IS NOT NULL AND json_type(v, '$.unit_price') IS NOT NULL AND json_type(v, '$.total_amount') IS NOT NULL AND json_type(v, '$.timestamp') IS NOT NULL)
   OR (topic = 'inventory-updates' AND json_type(v, '$.inventory_id') IS NOT NULL AND json_type(v, '$.store_id') IS NOT NULL AND json_type(v, '$.product_id') IS NOT NULL AND json_type(v, '$.quantity_change') IS NOT NULL AND json_type(v, '$.new_quantity') IS NOT NULL AND json_type(v, '$.reason') IS NOT NULL AND json_type(v, '$.timestamp') IS NOT NULL)
