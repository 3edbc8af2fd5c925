-- Per (store, product): observations with a time, restocks (stock above the
-- previous observation), newest stock, newest observation and restock times,
-- and whole days from each to 2026-04-01.
WITH inv AS (
    SELECT * FROM fact_inventory
    WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inventory_id) = 1
), seq AS (
    SELECT *,
           lag(quantity_on_hand) OVER (PARTITION BY store_key, product_key
                                       ORDER BY last_updated, inventory_id) AS prev,
           row_number() OVER (PARTITION BY store_key, product_key
                              ORDER BY last_updated DESC, inventory_id DESC) AS newest
    FROM inv
), agg AS (
    SELECT store_key, product_key,
           count(*) AS observations,
           count(*) FILTER (WHERE quantity_on_hand > prev) AS restocks,
           max(CASE WHEN newest = 1 THEN quantity_on_hand END) AS stock_on_hand,
           max(last_updated) AS last_observation_time,
           max(last_updated) FILTER (WHERE quantity_on_hand > prev) AS last_restock_time
    FROM seq GROUP BY ALL
)
SELECT *,
       date_diff('day', last_observation_time::DATE, DATE '2026-04-01') AS days_since_observation,
       date_diff('day', last_restock_time::DATE, DATE '2026-04-01') AS days_since_restock
FROM agg
