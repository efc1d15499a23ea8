WITH files AS (
    SELECT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           string_split(file_path, '/')[-1] AS file_name,
           ends_with(file_name, '.xlsx') AND NOT starts_with(file_name, '~$') AS eligible
    FROM upload_files
)
SELECT folder, count(*) FILTER (eligible) AS eligible_files,
       min(file_name) FILTER (eligible) AS picked_file,
       first(file_name ORDER BY modified_at DESC, file_name) FILTER (eligible) AS newest_file,
       coalesce(max(modified_at) FILTER (eligible)
                > arg_min(modified_at, file_name) FILTER (eligible), false) AS stale
FROM files
WHERE starts_with(file_path, 'masters/')
GROUP BY folder
