WITH listed AS (
    SELECT product, count(*) AS master_rows FROM stg_product_master GROUP BY product
), factors AS (
    SELECT product, count(*) AS factor
    FROM stg_product_master LEFT JOIN map_atc_group USING (atc) GROUP BY product
)
SELECT product, master_rows, factor, count(*) AS sale_rows,
       coalesce(sum(filled_amt), 0)::BIGINT AS raw_amt, raw_amt * (factor - 1) AS extra_amt
FROM raw_market_sales JOIN listed USING (product) JOIN factors USING (product)
WHERE factor > 1
GROUP BY product, master_rows, factor
