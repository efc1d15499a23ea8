WITH lines AS (
    SELECT amt, (SELECT count(*) FROM dim_customer AS d WHERE d.cust_code = f.cust_code) AS matches
    FROM fct_order_line AS f
)
SELECT count(*) AS fact_rows, coalesce(sum(matches), 0)::BIGINT AS joined_rows,
       count(*) FILTER (matches = 0) AS unmatched_rows,
       count(*) FILTER (matches > 1) AS multi_match_rows,
       coalesce(sum(amt), 0)::BIGINT AS fact_amt,
       coalesce(sum(amt * matches), 0)::BIGINT AS joined_amt,
       coalesce(round_even(joined_rows * 1000::HUGEINT / nullif(fact_rows, 0), 0) / 1000, 0)
           AS fanout,
       coalesce(round_even(joined_amt * 1000::HUGEINT / nullif(fact_amt, 0), 0) / 1000, 0)
           AS amt_ratio
FROM lines
