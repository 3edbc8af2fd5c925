SELECT CAST(strftime(timezone('UTC', transaction_time), '%Y%m') AS INTEGER) AS yyyymm, COUNT(*) AS row_count,
  MIN(transaction_time) AS min_time, MAX(transaction_time) AS max_time FROM fact_sales GROUP BY 1
