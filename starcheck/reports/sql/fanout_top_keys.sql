WITH lines AS (
    SELECT cust_code, count(*) AS line_cnt, coalesce(sum(amt), 0)::BIGINT AS amt
    FROM fct_order_line GROUP BY cust_code
), codes AS (
    SELECT cust_code, count(*) AS copies FROM dim_customer GROUP BY cust_code HAVING copies > 1
)
SELECT (row_number() OVER (ORDER BY line_cnt * (copies - 1) DESC, cust_code))::INTEGER AS place,
       cust_code, line_cnt, copies, line_cnt * (copies - 1) AS surplus_rows,
       amt * (copies - 1) AS surplus_amt
FROM lines JOIN codes USING (cust_code)
QUALIFY place <= 100
