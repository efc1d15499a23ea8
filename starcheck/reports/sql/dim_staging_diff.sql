WITH staging AS (
    SELECT cust_code, count(*) AS cnt, list_sort(list(DISTINCT (cust_name, region))) AS versions
    FROM stg_customer WHERE cust_code IS NOT NULL GROUP BY cust_code
), dim AS (
    SELECT cust_code, count(*) AS cnt, list_sort(list(DISTINCT (cust_name, region))) AS versions
    FROM dim_customer WHERE cust_code IS NOT NULL GROUP BY cust_code
), shared AS (
    SELECT * FROM stg_customer INTERSECT SELECT * FROM dim_customer
), lines AS (
    SELECT cust_code, count(*) AS cnt FROM fct_order_line GROUP BY cust_code
)
SELECT cust_code,
       CASE WHEN dim.cnt IS NULL THEN 'only_staging'
            WHEN staging.cnt IS NULL THEN 'only_dim'
            WHEN dim.cust_code IN (SELECT cust_code FROM shared) THEN 'overlap'
            ELSE 'changed' END AS status,
       coalesce(staging.cnt, 0) AS stg_rows, coalesce(dim.cnt, 0) AS dim_rows,
       coalesce(lines.cnt, 0) AS line_cnt
FROM staging FULL JOIN dim USING (cust_code) LEFT JOIN lines USING (cust_code)
WHERE staging.versions IS DISTINCT FROM dim.versions
