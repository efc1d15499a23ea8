WITH sales AS (
    SELECT delivery_id, filled_amt, count(*) OVER (PARTITION BY delivery_id) AS row_cnt,
           min(delivery_id) OVER (PARTITION BY datekey, product, manufacturer, filled_amt)
               AS original_id
    FROM raw_market_sales WHERE delivery_id IS NOT NULL
)
SELECT delivery_id, original_id, row_cnt, count(*) AS shared_rows,
       coalesce(sum(filled_amt), 0)::BIGINT AS shared_amt
FROM sales
WHERE original_id < delivery_id
GROUP BY ALL
HAVING 2 * shared_rows > row_cnt
