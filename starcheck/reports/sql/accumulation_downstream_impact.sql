WITH RECURSIVE links AS (
    SELECT DISTINCT source, target
    FROM (SELECT unnest(source_tables) AS source, target_table AS target FROM load_jobs)
    WHERE source <> target
), truncates AS (
    SELECT job_id, max(logged_at) AS last_truncate_at
    FROM load_log WHERE step = 'Truncate' AND status = 'Succeeded' GROUP BY job_id
), held AS (
    SELECT DISTINCT job_id, run_id, logged_at
    FROM load_log LEFT JOIN truncates USING (job_id)
    WHERE step = 'Copy' AND status = 'Succeeded' AND coalesce(logged_at >= last_truncate_at, true)
), causes AS (
    SELECT DISTINCT target_table AS cause
    FROM load_jobs JOIN held USING (job_id)
    WHERE target_table IS NOT NULL GROUP BY job_id, target_table HAVING count(*) >= 2
), reached(cause, table_name, distance) USING KEY (cause, table_name) AS (
    SELECT cause, cause, 0 FROM causes
    UNION ALL
    SELECT DISTINCT r.cause, l.target, r.distance + 1
    FROM reached AS r JOIN links AS l ON l.source = r.table_name
    ANTI JOIN recurring.reached AS seen ON seen.cause = r.cause AND seen.table_name = l.target
)
SELECT table_name, first(cause ORDER BY distance, cause) AS nearest_cause, min(distance) AS hops,
       count(*) AS cause_cnt
FROM reached
GROUP BY table_name
