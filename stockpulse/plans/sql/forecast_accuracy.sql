WITH f AS (SELECT * FROM fact_ml_predictions WHERE date_key < DATE '2026-04-01'
           QUALIFY row_number() OVER (PARTITION BY model_version, store_key, product_key, date_key
                                      ORDER BY prediction_date DESC, prediction_id DESC) = 1),
s AS (SELECT store_key, product_key, CAST(transaction_time AS DATE) AS date_key, sum(quantity) AS sold
        FROM (SELECT DISTINCT * FROM fact_sales) GROUP BY ALL),
b AS (SELECT f.*, CAST(coalesce(sold, 0) AS BIGINT) AS actual FROM f LEFT JOIN s USING (store_key, product_key, date_key))
SELECT model_version, product_key, count(*) AS forecasts, sum(predicted_demand) AS total_predicted,
       CAST(sum(actual) AS BIGINT) AS total_actual, avg(abs(predicted_demand - actual)) AS mae,
       sqrt(avg(CAST(predicted_demand - actual AS DOUBLE) ** 2)) AS rmse,
       100 * avg(abs(predicted_demand - actual) / abs(actual)) FILTER (actual <> 0) AS mape,
       avg(CASE WHEN actual BETWEEN confidence_low AND confidence_high THEN 1.0 ELSE 0.0 END) AS within_bounds
  FROM b GROUP BY model_version, product_key
