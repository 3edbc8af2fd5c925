WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v
      FROM broker_messages WHERE topic IN ('price-changes')),
o AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
c AS (SELECT "offset", CASE WHEN json_type(v, '$.price_change_id') = 'VARCHAR' THEN json_extract_string(v, '$.price_change_id') END AS pcid, CASE WHEN json_type(v, '$.product_id') = 'VARCHAR' THEN json_extract_string(v, '$.product_id') END AS pid,
  CASE WHEN json_type(v, '$.change_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(v, '$.change_pct') AS DECIMAL(20,6)) END AS pct,
  TRY_CAST(CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS TIMESTAMP) AS t FROM o),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY pid ORDER BY t DESC, pcid DESC, "offset" DESC) AS rn
  FROM c WHERE pid IS NOT NULL AND pct IS NOT NULL AND t IS NOT NULL) WHERE rn = 1),
r AS (SELECT p.sku, p.unit_price AS old_price, CAST(round(l.pct, 2) AS DECIMAL(7,2)) AS change_pct FROM l JOIN dim_product p ON p.sku = l.pid)
SELECT sku, old_price, change_pct, CAST(round(old_price * (1 + change_pct / 100), 2) AS DECIMAL(10,2)) AS new_price FROM r
WHERE CAST(round(old_price * (1 + change_pct / 100), 2) AS DECIMAL(10,2)) <> old_price
