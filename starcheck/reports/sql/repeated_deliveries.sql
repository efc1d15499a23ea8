WITH deliveries AS (
    SELECT delivery_id, list_sort(list((datekey, product, manufacturer, filled_amt))) AS content,
           count(*) AS row_cnt, coalesce(sum(filled_amt), 0)::BIGINT AS amt
    FROM raw_market_sales WHERE delivery_id IS NOT NULL GROUP BY delivery_id
)
SELECT delivery_id, min(delivery_id) OVER (PARTITION BY content) AS original_id, row_cnt, amt
FROM deliveries
QUALIFY delivery_id <> original_id
