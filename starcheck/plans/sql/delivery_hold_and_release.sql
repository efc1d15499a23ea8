WITH lines AS (
    SELECT delivery_id, to_json((datekey, product, manufacturer, filled_amt)) AS line, count(*) AS times,
           sum(count(*)) OVER (PARTITION BY delivery_id) AS size
    FROM raw_market_sales WHERE delivery_id IS NOT NULL GROUP BY delivery_id, line
), held AS (
    SELECT own.delivery_id FROM lines AS own JOIN lines AS other USING (line)
    WHERE other.times >= own.times AND (other.size > own.size OR other.delivery_id < own.delivery_id)
    GROUP BY own.delivery_id, other.delivery_id, own.size HAVING sum(own.times) = own.size
), factors AS (
    SELECT product, count(*) AS factor
    FROM stg_product_master LEFT JOIN map_atc_group USING (atc) GROUP BY ALL
), sales AS (
    SELECT stage, datekey, filled_amt, coalesce(factor, 1) AS factor,
           stage = 'held' AND (delivery_id IN (FROM held)) IS TRUE AS is_held
    FROM raw_market_sales LEFT JOIN factors USING (product),
         unnest(['loaded', 'held', 'released']) AS stages (stage)
)
SELECT stage, datekey,
       count(*) FILTER (NOT is_held) AS sale_rows, count(*) FILTER (is_held) AS held_rows,
       coalesce(sum(factor) FILTER (NOT is_held), 0)::BIGINT AS fact_rows,
       coalesce(sum(factor * filled_amt) FILTER (NOT is_held), 0)::BIGINT AS fact_amt
FROM sales GROUP BY ALL
