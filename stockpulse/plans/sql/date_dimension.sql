WITH b AS (SELECT MIN(date_key) AS lo, MAX(date_key) AS hi FROM fact_sales),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_key FROM b)
SELECT date_key, date_key AS full_date, CAST(isodow(date_key) AS INTEGER) AS day_of_week,
       CAST(month(date_key) AS INTEGER) AS month, CAST(quarter(date_key) AS INTEGER) AS quarter,
       CAST(year(date_key) AS INTEGER) AS year, 0 AS is_holiday,
       CASE WHEN isodow(date_key) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM d
