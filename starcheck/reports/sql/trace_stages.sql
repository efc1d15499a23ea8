WITH stages(stage_no, stage, row_cnt, expected_cnt) AS (
    SELECT 1, 'staging', count(*), count(DISTINCT cust_code) FROM stg_customer
    UNION ALL
    SELECT 2, 'dimension', count(*), count(DISTINCT cust_code) FROM dim_customer
    UNION ALL
    SELECT 3, 'view',
           (SELECT count(*) FROM fct_order_line JOIN dim_customer USING (cust_code)),
           (SELECT count(*) FROM fct_order_line SEMI JOIN dim_customer USING (cust_code))
)
SELECT *, row_cnt - expected_cnt AS surplus_rows,
       stage_no IS NOT DISTINCT FROM (SELECT min(stage_no) FROM stages WHERE row_cnt > expected_cnt)
           AS first_bad
FROM stages
