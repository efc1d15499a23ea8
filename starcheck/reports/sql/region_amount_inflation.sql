WITH customers AS (
    SELECT true AS reported, * FROM dim_customer UNION ALL SELECT false, * FROM stg_customer
)
SELECT region, count(*) FILTER (reported) AS reported_rows,
       count(*) FILTER (NOT reported) AS refreshed_rows,
       coalesce(sum(amt) FILTER (reported), 0)::BIGINT AS reported_amt,
       coalesce(sum(amt) FILTER (NOT reported), 0)::BIGINT AS refreshed_amt,
       coalesce(round_even(reported_amt * 1000::HUGEINT / nullif(refreshed_amt, 0), 0) / 1000, 0)
           AS amt_ratio
FROM fct_order_line JOIN customers USING (cust_code)
GROUP BY region
