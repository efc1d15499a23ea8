WITH params AS (
    SELECT proc_name, regexp_replace(param_name, '^@', '') AS name, has_default_value
    FROM procedure_params
), jobs AS (
    SELECT *, CASE WHEN json_valid(proc_args) THEN json_keys(proc_args) END AS supplied
    FROM load_jobs
), unknown AS (
    SELECT * FROM (SELECT *, unnest(supplied) AS name FROM jobs)
    SEMI JOIN params USING (proc_name) ANTI JOIN params USING (proc_name, name)
)
SELECT job_id, target_table, u.name AS param, p.name AS suggested_param,
       levenshtein(lower(u.name), lower(p.name))::INTEGER AS distance
FROM unknown AS u
LEFT JOIN params AS p ON u.proc_name = p.proc_name AND NOT list_contains(supplied, p.name)
    AND (NOT has_default_value OR levenshtein(lower(u.name), lower(p.name)) <= 2)
QUALIFY row_number() OVER (
    PARTITION BY job_id, u.name ORDER BY distance, has_default_value, p.name
) = 1
