WITH arrivals AS (
    SELECT datekey,
           date_diff('month', try_strptime(datekey, '%Y%m%d'), received_at)::INT AS months_after,
           count(*) AS sale_rows, coalesce(sum(filled_amt), 0)::BIGINT AS amt
    FROM raw_market_sales
    WHERE regexp_full_match(datekey, '[0-9]{4}(0[1-9]|1[0-2])01')
    GROUP BY ALL
)
SELECT *, coalesce(sum(amt) OVER (PARTITION BY datekey ORDER BY months_after NULLS LAST)
                   / nullif(sum(amt) OVER (PARTITION BY datekey), 0), 0) AS share_so_far
FROM arrivals
