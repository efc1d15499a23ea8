WITH jobs AS MATERIALIZED (
    FROM load_jobs SEMI JOIN procedure_params USING (proc_name)
    WHERE CASE WHEN json_valid(proc_args) THEN json_type(proc_args) = 'OBJECT' END
), members AS (
    SELECT job_id, target_table, proc_name, key AS param, arg_max_null(value, id) AS setting
    FROM jobs, json_each(proc_args) GROUP BY ALL
), arguments AS (
    SELECT DISTINCT job_id, target_table, param, type_name, max_length,
           setting ->> '$.type' AS declared, setting ->> '$.value' AS value,
           coalesce(json_type(setting, '$.value'), 'NULL') AS kind,
           CASE WHEN kind = 'VARCHAR' THEN value END AS text
    FROM members JOIN procedure_params USING (proc_name) WHERE param_name = '@' || param
), named_tables AS (
    SELECT own.job_id, own.target_table, own.param,
           if(prefix.param IS NULL, own.text, prefix.text || '.' || own.text) AS name
    FROM arguments AS own
    LEFT JOIN arguments AS prefix ON prefix.job_id = own.job_id AND prefix.param = 'SchemaName'
    WHERE own.text IS NOT NULL
      AND own.param IN ('Target', 'Target1', 'Target2', 'Target3', 'StageTable', 'ErrorTable')
)
SELECT job_id, target_table, param, 'wrong_table' AS problem FROM named_tables
WHERE job_id NOT IN (SELECT job_id FROM named_tables WHERE name = target_table)
UNION ALL
SELECT job_id, target_table, NULL, 'no_table' FROM jobs ANTI JOIN named_tables USING (job_id)
UNION ALL
SELECT job_id, target_table, param, 'wrong_type' FROM arguments
WHERE CASE type_name
    WHEN 'nvarchar' THEN declared = 'String' AND kind IN ('NULL', 'VARCHAR')
    WHEN 'int' THEN declared = 'Int32'
        AND (kind = 'NULL' OR kind LIKE '%BIGINT' AND try_cast(value AS INT) IS NOT NULL)
    ELSE true END IS NOT TRUE
UNION ALL
SELECT job_id, target_table, param, 'too_long' FROM arguments
WHERE type_name = 'nvarchar'
  AND 2 * length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > max_length
