WITH d AS (SELECT store_key, product_key, AVG(predicted_demand) AS avg_daily_demand
           FROM fact_ml_predictions
           WHERE date_key BETWEEN DATE '2026-04-01' AND DATE '2026-04-07' GROUP BY 1, 2),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store_key, product_key
                     ORDER BY last_updated DESC, inventory_id DESC) AS rn FROM fact_inventory)
      WHERE rn = 1)
SELECT d.store_key, d.product_key, CAST(avg_daily_demand AS DOUBLE) AS avg_daily_demand,
       l.quantity_on_hand AS current_stock, 3 * avg_daily_demand AS safety_stock,
       1.2 * avg_daily_demand * 2 + 3 * avg_daily_demand AS reorder_point,
       30 * avg_daily_demand AS order_up_to,
       CASE WHEN l.quantity_on_hand <= 1.2 * avg_daily_demand * 2 + 3 * avg_daily_demand
                 AND ceil(30 * avg_daily_demand - l.quantity_on_hand) > 0
            THEN CAST(ceil(30 * avg_daily_demand - l.quantity_on_hand) AS BIGINT) ELSE 0 END AS order_quantity
FROM d JOIN l ON d.store_key = l.store_key AND d.product_key = l.product_key
