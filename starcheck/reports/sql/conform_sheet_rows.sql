WITH cells AS (
    SELECT sheet_id, row_no,
           unnest(['ingredient', 'product', 'brand', 'manufacturer', 'atc', 'pack_size',
                   'unit_price']) AS column_name,
           unnest([ingredient, product, brand, manufacturer, atc, pack_size, unit_price]) AS cell
    FROM product_sheet_rows
), texts AS (
    SELECT *, coalesce(cell.text_value, cell.int_value::VARCHAR,
                       CASE WHEN NOT isnan(cell.float_value) THEN cell.float_value::VARCHAR END)
               AS text
    FROM cells
)
SELECT sheet_id, row_no,
       max(text) FILTER (column_name = 'ingredient') AS ingredient,
       max(text) FILTER (column_name = 'product') AS product,
       max(text) FILTER (column_name = 'brand') AS brand,
       max(text) FILTER (column_name = 'manufacturer') AS manufacturer,
       max(text) FILTER (column_name = 'atc') AS atc,
       max(text) FILTER (column_name = 'pack_size') AS pack_size,
       NULL::VARCHAR AS remark, 260505 AS create_date
FROM texts
GROUP BY sheet_id, row_no
