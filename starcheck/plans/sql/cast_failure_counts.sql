WITH cells AS (
    SELECT sheet_id, row_no,
           unnest(['ingredient', 'product', 'brand', 'manufacturer', 'atc', 'pack_size',
                   'unit_price']) AS column_name,
           unnest([ingredient, product, brand, manufacturer, atc, pack_size, unit_price]) AS cell
    FROM product_sheet_rows
), parts AS (
    SELECT sheet_id, row_no, column_name, trim(cell.text_value, ' ') AS text,
           cell.int_value AS whole, cell.float_value AS number
    FROM cells WHERE column_name IN ('pack_size', 'unit_price')
), converted AS (
    SELECT sheet_id, row_no, column_name,
           CASE WHEN column_name <> 'pack_size' THEN NULL
                WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS BIGINT)
                WHEN text IS NOT NULL THEN NULL
                WHEN whole IS NOT NULL THEN whole
                WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS as_integer,
           CASE WHEN column_name <> 'unit_price' THEN NULL
                WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                    THEN try_cast(text AS DOUBLE)
                WHEN text IS NULL THEN coalesce(whole::DOUBLE, number) END AS as_float,
           CASE WHEN as_integer IS NOT NULL OR isfinite(as_float) THEN 'ok'
                WHEN text = '' THEN 'blank'
                WHEN text IS NULL AND whole IS NULL AND coalesce(isnan(number), true) THEN 'blank'
                ELSE 'failed' END AS status
    FROM parts
)
SELECT column_name, count(*) FILTER (status = 'blank') AS blank_cnt,
       count(*) FILTER (status = 'ok') AS ok_cnt, count(*) FILTER (status = 'failed') AS failed_cnt
FROM (VALUES ('pack_size'), ('unit_price')) AS names(column_name)
LEFT JOIN converted USING (column_name)
GROUP BY column_name
