WITH truncates AS (
    SELECT job_id, max(logged_at) AS last_truncate_at
    FROM load_log WHERE step = 'Truncate' AND status = 'Succeeded' GROUP BY job_id
), held AS (
    SELECT DISTINCT job_id, run_id, logged_at
    FROM load_log LEFT JOIN truncates USING (job_id)
    WHERE step = 'Copy' AND status = 'Succeeded' AND coalesce(logged_at >= last_truncate_at, true)
)
SELECT job_id, target_table, last_truncate_at, count(run_id) AS loads_held,
       min(logged_at) AS oldest_held_at, count(run_id) >= 2 AS accumulated
FROM load_jobs LEFT JOIN truncates USING (job_id) LEFT JOIN held USING (job_id)
GROUP BY ALL
