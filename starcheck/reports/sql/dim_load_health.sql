WITH dims AS (
    SELECT 'current' AS dim_state, cust_code FROM dim_customer
    UNION ALL SELECT 'refreshed', cust_code FROM stg_customer
), joined AS (
    SELECT dim_state, amt FROM fct_order_line JOIN dims USING (cust_code)
), measured AS (
    SELECT state,
           (SELECT count(*) FROM stg_customer) AS stg_total,
           (SELECT count(DISTINCT cust_code) FROM stg_customer) AS stg_distinct,
           (SELECT count(*) FROM dims WHERE dim_state = state) AS dim_total,
           (SELECT count(DISTINCT cust_code) FROM dims WHERE dim_state = state) AS dim_distinct,
           (SELECT coalesce(max(cnt), 0)
            FROM (SELECT dim_state, count(*) AS cnt FROM dims GROUP BY dim_state, cust_code)
            WHERE dim_state = state) AS dim_max_dup,
           (SELECT count(*) FROM fct_order_line) AS fct_rows,
           (SELECT count(*) FROM joined WHERE dim_state = state) AS view_rows,
           (SELECT sum(amt) FROM fct_order_line) AS fct_amt,
           (SELECT sum(amt) FROM joined WHERE dim_state = state) AS view_amt
    FROM (VALUES ('current'), ('refreshed')) AS states(state)
)
SELECT * EXCLUDE (fct_amt, view_amt),
       coalesce(round_even(view_rows * 1000::HUGEINT / nullif(fct_rows, 0), 0) / 1000, 0) AS fanout,
       coalesce(round_even(view_amt * 1000::HUGEINT / nullif(fct_amt, 0), 0) / 1000, 0)
           AS amt_ratio,
       dim_total = dim_distinct AS key_unique
FROM measured
