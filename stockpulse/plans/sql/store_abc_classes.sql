-- ABC class of every product per store: A while the revenue share of the
-- products ranked before it is below 80%, B below 95%, C after that.
WITH sales AS (
    SELECT * FROM fact_sales QUALIFY row_number() OVER (PARTITION BY sale_id) = 1
), per_pair AS (
    SELECT store_key, product_key, sum(revenue) AS revenue, sum(quantity) AS units_sold
    FROM sales GROUP BY ALL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY store_key ORDER BY revenue DESC, product_key)
               AS revenue_rank,
           sum(revenue) OVER (PARTITION BY store_key ORDER BY revenue DESC, product_key
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(revenue) OVER (PARTITION BY store_key) AS total
    FROM per_pair
), shares AS (
    SELECT *, CASE WHEN total > 0 THEN total::DOUBLE END AS total_d
    FROM ranked
)
SELECT store_key, product_key, revenue, units_sold, revenue_rank,
       revenue::DOUBLE / total_d AS revenue_share,
       cum::DOUBLE / total_d AS cumulative_share,
       CASE WHEN total_d IS NULL THEN NULL
            WHEN (cum - revenue)::DOUBLE / total_d < 0.80 THEN 'A'
            WHEN (cum - revenue)::DOUBLE / total_d < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM shares
