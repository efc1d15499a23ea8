WITH unmapped AS (
    SELECT DISTINCT atc, product FROM stg_product_master ANTI JOIN map_atc_group USING (atc)
)
SELECT u.atc, count(DISTINCT u.product) AS product_cnt, count(s.product) AS sale_rows,
       coalesce(sum(s.filled_amt), 0)::BIGINT AS amt
FROM unmapped AS u LEFT JOIN raw_market_sales AS s ON u.product = s.product
GROUP BY u.atc
