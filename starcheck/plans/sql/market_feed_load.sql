WITH files AS (
    SELECT file_path AS source_file, string_split(decode(content), chr(10)) AS lines
    FROM upload_files WHERE starts_with(file_path, 'market/') AND ends_with(file_path, '.csv')
), data_lines AS (
    SELECT source_file, regexp_replace(unnest(lines[2:]), '\r$', '') AS line FROM files
), split AS (
    SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
           [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
    FROM data_lines WHERE line <> ''
), feed AS (
    SELECT fields[1] AS datekey, fields[2] AS product, fields[3] AS manufacturer,
           try_cast(regexp_extract(fields[4], '^-?[0-9]+$') AS BIGINT) AS filled_amt,
           source_file, line,
           CASE WHEN NOT well_quoted THEN 'bad_quoting'
                WHEN len(fields) <> 4 THEN 'wrong_field_count'
                WHEN fields[4] IS NOT NULL AND filled_amt IS NULL THEN 'bad_number' END AS reason
    FROM split
)
SELECT datekey, product, manufacturer, filled_amt, source_file FROM feed WHERE reason IS NULL
