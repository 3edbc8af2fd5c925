WITH r AS (SELECT DISTINCT * FROM job_runs),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY
              CASE WHEN status <> 'RUNNING' THEN 1 ELSE 0 END DESC, last_updated DESC) AS rn,
         MIN(start_time) OVER (PARTITION BY job_id) AS first_start,
         MAX(last_updated) OVER (PARTITION BY job_id) AS newest
  FROM r)
SELECT job_id, job_name, first_start AS start_time, end_time, status, records_processed,
       processing_duration_seconds, error_message, checkpoint_location, newest AS last_updated
FROM ranked WHERE rn = 1
