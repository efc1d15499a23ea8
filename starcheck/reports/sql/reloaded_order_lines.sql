WITH lines AS (
    SELECT loaded_at, amt,
           loaded_at > min(loaded_at) OVER (PARTITION BY order_no, cust_code, qty, amt, ordered_at)
               AS reloaded
    FROM fct_order_line WHERE loaded_at IS NOT NULL
)
SELECT loaded_at, count(*) AS line_cnt, count(*) FILTER (reloaded) AS reloaded_cnt,
       coalesce(sum(amt) FILTER (reloaded), 0)::BIGINT AS reloaded_amt
FROM lines
GROUP BY loaded_at
HAVING reloaded_cnt > 0
