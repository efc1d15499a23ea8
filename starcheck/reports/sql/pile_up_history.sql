WITH steps AS (
    SELECT DISTINCT run_id, job_id, step, logged_at FROM load_log WHERE status = 'Succeeded'
), copies AS (
    SELECT *,
           (SELECT max(logged_at) FROM steps AS t
            WHERE t.job_id = c.job_id AND t.step = 'Truncate' AND t.logged_at <= c.logged_at)
               AS emptied_at,
           (SELECT min(logged_at) FROM steps AS t
            WHERE t.job_id = c.job_id AND t.step = 'Truncate' AND t.logged_at > c.logged_at)
               AS cleared_at
    FROM steps AS c WHERE step = 'Copy'
)
SELECT job_id, target_table, min(logged_at) AS first_copy_at, max(logged_at) AS last_copy_at,
       cleared_at, count(*) AS loads_held
FROM copies LEFT JOIN load_jobs USING (job_id)
GROUP BY job_id, target_table, emptied_at, cleared_at
HAVING loads_held >= 2
