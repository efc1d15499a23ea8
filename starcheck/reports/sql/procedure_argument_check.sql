WITH params AS (
    SELECT proc_name, regexp_replace(param_name, '^@', '') AS param, has_default_value
    FROM procedure_params
), jobs AS (
    SELECT job_id, target_table, proc_name,
           proc_name IN (SELECT proc_name FROM params) IS TRUE AS known,
           CASE WHEN proc_args IS NULL THEN []
                WHEN NOT json_valid(proc_args) THEN NULL
                WHEN json_type(proc_args) = 'OBJECT' THEN json_keys(proc_args) END AS supplied
    FROM load_jobs
)
SELECT job_id, target_table, NULL::VARCHAR AS param, 'no_procedure' AS problem
FROM jobs WHERE NOT known
UNION
SELECT job_id, target_table, NULL, 'unreadable' FROM jobs WHERE known AND supplied IS NULL
UNION
SELECT job_id, target_table, param, 'unknown'
FROM (SELECT *, unnest(supplied) AS param FROM jobs WHERE known)
ANTI JOIN params USING (proc_name, param)
UNION
SELECT job_id, target_table, param, 'missing'
FROM jobs JOIN params USING (proc_name)
WHERE NOT has_default_value AND NOT list_contains(supplied, param)
