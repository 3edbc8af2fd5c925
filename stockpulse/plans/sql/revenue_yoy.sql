WITH s AS (SELECT DISTINCT * FROM fact_sales),
m AS (SELECT CAST(date_trunc('month', date_key) AS DATE) AS month_start, SUM(revenue) AS revenue
      FROM s GROUP BY 1)
SELECT a.month_start, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS revenue_yoy
FROM m a LEFT JOIN m b ON b.month_start = a.month_start - INTERVAL 12 MONTH
