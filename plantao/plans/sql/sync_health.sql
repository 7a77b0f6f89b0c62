-- Per tenant and source: runs, errors, last success, longest gap and late runs.
WITH logs AS (
    SELECT *,
           lag(started_at) OVER w AS prev_start,
           lag(expected_next_run) OVER w AS prev_next
    FROM import_logs
    WINDOW w AS (PARTITION BY company_id, source ORDER BY started_at, log_id)
)
SELECT company_id, source,
       count(*) AS runs,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'error') / count(*) AS error_rate,
       max(finished_at) FILTER (WHERE status = 'success') AS last_success,
       max((epoch_us(started_at) - epoch_us(prev_start)) / 60000000.0) AS max_gap_min,
       count(*) FILTER (WHERE started_at > prev_next + INTERVAL 15 MINUTE) AS late_runs
FROM logs GROUP BY company_id, source
