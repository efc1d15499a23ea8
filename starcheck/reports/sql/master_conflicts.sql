WITH cells(table_name, key_value, column_name, value) AS (
    SELECT 'stg_product_master', product, unnest(['brand', 'manufacturer', 'atc', 'ingredient']),
           unnest([brand, manufacturer, atc, ingredient])
    FROM stg_product_master
    UNION ALL
    SELECT 'map_atc_group', atc, 'item_class_group', item_class_group FROM map_atc_group
    UNION ALL
    SELECT 'dim_customer', cust_code, unnest(['cust_name', 'region']), unnest([cust_name, region])
    FROM dim_customer
), copies AS (
    SELECT *, count(*) AS cnt FROM cells WHERE key_value IS NOT NULL GROUP BY ALL
)
SELECT table_name, key_value, column_name, count(*) AS value_cnt,
       first(value ORDER BY cnt DESC, value NULLS LAST) AS usual_value, max(cnt) AS usual_rows,
       (sum(cnt) - max(cnt))::BIGINT AS other_rows
FROM copies
GROUP BY table_name, key_value, column_name
HAVING value_cnt > 1
