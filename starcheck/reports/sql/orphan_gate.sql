WITH checked(link, key, matches) AS (
    SELECT 'sales_master', product::VARCHAR,
           (SELECT count(*) FROM stg_product_master AS d WHERE d.product = f.product)
    FROM raw_market_sales AS f
    UNION ALL
    SELECT 'master_map', atc::VARCHAR,
           (SELECT count(*) FROM map_atc_group AS d WHERE d.atc = f.atc)
    FROM stg_product_master AS f
    UNION ALL
    SELECT 'orders_staging', cust_code::VARCHAR,
           (SELECT count(*) FROM stg_customer AS d WHERE d.cust_code = f.cust_code)
    FROM fct_order_line AS f
    UNION ALL
    SELECT 'log_jobs', job_id::VARCHAR,
           (SELECT count(*) FROM load_jobs AS d WHERE d.job_id = f.job_id)
    FROM load_log AS f
), names(link) AS (
    VALUES ('sales_master'), ('master_map'), ('orders_staging'), ('log_jobs')
)
SELECT link, count(matches) AS checked_rows, count(*) FILTER (matches = 0) AS orphan_rows,
       count(DISTINCT key) FILTER (matches = 0) AS orphan_keys, orphan_rows = 0 AS passed
FROM names LEFT JOIN checked USING (link)
GROUP BY link
