WITH cells AS (
    SELECT sheet_id, row_no,
           unnest(['ingredient', 'product', 'brand', 'manufacturer', 'atc', 'pack_size',
                   'unit_price']) AS column_name,
           unnest([ingredient, product, brand, manufacturer, atc, pack_size, unit_price]) AS cell
    FROM product_sheet_rows
), kinds AS (
    SELECT *, CASE WHEN cell.text_value IS NOT NULL THEN 'text'
                   WHEN cell.int_value IS NOT NULL THEN 'int'
                   WHEN isnan(cell.float_value) THEN 'nan'
                   WHEN cell.float_value IS NOT NULL THEN 'float' END AS kind
    FROM cells
)
SELECT sheet_id, column_name,
       count(*) FILTER (kind = 'text') AS text_cells, count(*) FILTER (kind = 'int') AS int_cells,
       count(*) FILTER (kind = 'float') AS float_cells, count(*) FILTER (kind = 'nan') AS nan_cells,
       count(*) FILTER (kind IS NULL) AS null_cells,
       count(DISTINCT replace(kind, 'nan', 'float')) > 1 AS mixed
FROM kinds
GROUP BY sheet_id, column_name
