WITH s AS (SELECT DISTINCT * FROM fact_sales),
d AS (SELECT s.product_key, s.store_key, p.category, p.brand, st.region, CAST(timezone('UTC', transaction_time) AS DATE) AS day,
  CAST(SUM(quantity) AS BIGINT) AS daily_demand, AVG(s.unit_price) AS avg_unit_price
  FROM s LEFT JOIN dim_product p ON s.product_key = p.product_key LEFT JOIN dim_store st ON s.store_key = st.store_key
  GROUP BY 1, 2, 3, 4, 5, 6),
f AS (SELECT *, CAST(dayofweek(day) + 1 AS INTEGER) AS day_of_week, CAST(month(day) AS INTEGER) AS month,
  CASE WHEN dayofweek(day) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  LAG(daily_demand, 1) OVER w AS demand_lag_1, LAG(daily_demand, 7) OVER w AS demand_lag_7, LAG(daily_demand, 30) OVER w AS demand_lag_30,
  AVG(daily_demand) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_avg_7,
  AVG(daily_demand) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_avg_30
  FROM d WINDOW w AS (PARTITION BY store_key, product_key ORDER BY day))
SELECT product_key, store_key, category, brand, region, day, daily_demand, avg_unit_price, day_of_week, month, is_weekend,
  demand_lag_1, demand_lag_7, demand_lag_30, rolling_avg_7, rolling_avg_30 FROM f WHERE demand_lag_30 IS NOT NULL
