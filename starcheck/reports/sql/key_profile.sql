WITH keys(table_name, key) AS (
    SELECT 'stg_customer', cust_code FROM stg_customer
    UNION ALL SELECT 'dim_customer', cust_code FROM dim_customer
    UNION ALL SELECT 'fct_order_line', cust_code FROM fct_order_line
    UNION ALL SELECT 'stg_product_master', product FROM stg_product_master
    UNION ALL SELECT 'raw_market_sales', product FROM raw_market_sales
    UNION ALL SELECT 'map_atc_group', atc FROM map_atc_group
), copies AS (
    SELECT table_name, key, count(*) AS cnt FROM keys GROUP BY ALL
), names(table_name) AS (
    VALUES ('stg_customer'),
           ('dim_customer'),
           ('fct_order_line'),
           ('stg_product_master'),
           ('raw_market_sales'),
           ('map_atc_group')
)
SELECT table_name, coalesce(sum(cnt), 0)::BIGINT AS total_cnt, count(key) AS distinct_cnt,
       coalesce(sum(cnt) FILTER (key IS NULL), 0)::BIGINT AS null_key_cnt,
       coalesce(max(cnt), 0) AS max_copies
FROM names LEFT JOIN copies USING (table_name)
GROUP BY table_name
