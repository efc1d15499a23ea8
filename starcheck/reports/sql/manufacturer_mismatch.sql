WITH makers AS (
    SELECT product, min(manufacturer) AS master_manufacturer
    FROM stg_product_master WHERE manufacturer IS NOT NULL GROUP BY product
)
SELECT product, manufacturer, master_manufacturer, count(*) AS sale_rows,
       coalesce(sum(filled_amt), 0)::BIGINT AS amt
FROM raw_market_sales JOIN makers USING (product)
ANTI JOIN stg_product_master USING (product, manufacturer)
GROUP BY ALL
