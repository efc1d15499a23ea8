SELECT DISTINCT c.run_id, c.job_id, j.target_table, c.logged_at AS copied_at,
       t.status AS truncate_status,
       CASE WHEN regexp_full_match(c.message, '[0-9]{1,18} rows')
            THEN split_part(c.message, ' ', 1)::BIGINT END AS copied_rows
FROM load_log AS c
LEFT JOIN load_log AS t ON c.run_id = t.run_id AND t.step = 'Truncate'
LEFT JOIN load_jobs AS j ON c.job_id = j.job_id
WHERE c.step = 'Copy' AND c.status = 'Succeeded' AND t.status IS DISTINCT FROM 'Succeeded'
