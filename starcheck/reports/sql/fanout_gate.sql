WITH checked(link, key, matches) AS (
    SELECT 'orders_dim', cust_code::VARCHAR,
           (SELECT count(*) FROM dim_customer AS d WHERE d.cust_code = f.cust_code)
    FROM fct_order_line AS f
    UNION ALL
    SELECT 'orders_staging', cust_code::VARCHAR,
           (SELECT count(*) FROM stg_customer AS d WHERE d.cust_code = f.cust_code)
    FROM fct_order_line AS f
    UNION ALL
    SELECT 'sales_master', product::VARCHAR,
           (SELECT count(*) FROM stg_product_master AS d WHERE d.product = f.product)
    FROM raw_market_sales AS f
    UNION ALL
    SELECT 'log_jobs', job_id::VARCHAR,
           (SELECT count(*) FROM load_jobs AS d WHERE d.job_id = f.job_id)
    FROM load_log AS f
), names(link) AS (
    VALUES ('orders_dim'), ('orders_staging'), ('sales_master'), ('log_jobs')
)
SELECT link, count(matches) AS fact_rows, coalesce(sum(matches), 0)::BIGINT AS joined_rows,
       count(*) FILTER (matches = 0) AS unmatched_rows,
       count(*) FILTER (matches > 1) AS multi_match_rows,
       unmatched_rows = 0 AND multi_match_rows = 0 AS passed
FROM names LEFT JOIN checked USING (link)
GROUP BY link
