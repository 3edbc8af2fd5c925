WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v FROM broker_messages),
t AS (SELECT topic, "timestamp" AS b, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN
   CASE WHEN json_type(v, '$.timestamp') IS NOT NULL THEN TRY_CAST(CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS TIMESTAMP)
        WHEN json_type(v, '$.sale_timestamp') IS NOT NULL THEN TRY_CAST(CASE WHEN json_type(v, '$.sale_timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.sale_timestamp') END AS TIMESTAMP)
        WHEN json_type(v, '$.update_timestamp') IS NOT NULL THEN TRY_CAST(CASE WHEN json_type(v, '$.update_timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.update_timestamp') END AS TIMESTAMP) END END AS pt FROM m),
l AS (SELECT topic, date_trunc('hour', b) AS hour, pt, (epoch_us(b) - epoch_us(pt)) / 1e6 AS lateness FROM t)
SELECT topic, hour, COUNT(*) AS messages, COUNT(*) FILTER (WHERE lateness > 60) AS late_messages,
  COUNT(*) FILTER (WHERE lateness < 0) AS early_messages, MAX(lateness) AS max_lateness_seconds,
  COUNT(*) FILTER (WHERE pt IS NULL) AS unparsed_time FROM l GROUP BY topic, hour
