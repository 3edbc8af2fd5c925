WITH s AS (SELECT DISTINCT * FROM fact_sales WHERE customer_id <> ''),
c AS (SELECT customer_id,
             CAST(DATE '2026-04-01' - max(date_key) FILTER (quantity > 0) AS INTEGER) AS recency_days,
             count(*) FILTER (quantity > 0) AS frequency, sum(revenue) AS monetary
        FROM s GROUP BY customer_id HAVING count(*) FILTER (quantity > 0) > 0),
r AS (SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
             1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS frequency_score,
             1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS monetary_score FROM c)
SELECT *, concat(recency_score, frequency_score, monetary_score) AS segment FROM r
