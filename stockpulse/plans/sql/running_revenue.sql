WITH s AS (SELECT DISTINCT * FROM fact_sales),
d AS (SELECT date_key, SUM(revenue) AS daily_revenue FROM s GROUP BY date_key)
SELECT date_key, daily_revenue,
       SUM(daily_revenue) OVER (ORDER BY date_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM d
