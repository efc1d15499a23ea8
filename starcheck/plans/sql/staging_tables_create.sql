WITH stored(table_name, row_cnt, names, filled) AS (
    SELECT 'stg_product_master', count(*),
           ['product', 'brand', 'manufacturer', 'atc', 'ingredient'],
           [count(product), count(brand), count(manufacturer), count(atc), count(ingredient)]
    FROM stg_product_master
    UNION ALL
    SELECT 'map_atc_group', count(*), ['atc', 'item_class_group'],
           [count(atc), count(item_class_group)]
    FROM map_atc_group
    UNION ALL
    SELECT 'raw_market_sales', count(*), ['datekey', 'product', 'manufacturer', 'filled_amt'],
           [count(datekey), count(product), count(manufacturer), count(filled_amt)]
    FROM raw_market_sales
), described AS (
    SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS column_no
    FROM stored
)
SELECT table_name, column_name, column_no,
       CASE column_name WHEN 'filled_amt' THEN 'bigint' ELSE 'string' END AS data_type,
       row_cnt, row_cnt - filled[column_no] AS null_cnt
FROM described
