SELECT DISTINCT run_id, c.job_id, t.logged_at AS failed_at, c.logged_at AS copied_at, t.message
FROM load_log AS t JOIN load_log AS c USING (run_id)
WHERE t.step = 'Truncate' AND t.status = 'Failed' AND c.step = 'Copy' AND c.status = 'Succeeded'
