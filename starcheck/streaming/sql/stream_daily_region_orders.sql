WITH lines AS (
    SELECT DISTINCT order_no, cust_code, qty, amt, ordered_at
    FROM fct_order_line WHERE ordered_at IS NOT NULL
), regions AS (
    SELECT cust_code, min(region) AS region FROM stg_customer GROUP BY cust_code
)
SELECT ordered_at::DATE AS order_date, region, count(*) AS line_cnt,
       coalesce(sum(qty), 0)::BIGINT AS qty, coalesce(sum(amt), 0)::BIGINT AS amt
FROM lines JOIN regions USING (cust_code)
GROUP BY ALL
