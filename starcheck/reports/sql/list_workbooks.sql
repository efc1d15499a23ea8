WITH files AS (
    SELECT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           string_split(file_path, '/')[-1] AS file_name,
           ends_with(file_name, '.xlsx') AND NOT starts_with(file_name, '~$') AS eligible
    FROM upload_files
)
SELECT file_path, folder, file_name, octet_length(content) AS size_bytes, modified_at
FROM files
WHERE eligible
