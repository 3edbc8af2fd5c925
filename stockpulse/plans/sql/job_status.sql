SELECT DISTINCT job_id, job_name, status, start_time, end_time, records_processed,
       processing_duration_seconds, error_message, last_updated
FROM job_runs
WHERE last_updated >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 1 DAY
ORDER BY last_updated DESC, job_id, status
