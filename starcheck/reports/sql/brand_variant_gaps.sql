WITH sales AS (
    SELECT split_part(product, ' ', 1) AS brand, product, filled_amt,
           EXISTS (SELECT 1 FROM stg_product_master AS m WHERE m.product = s.product) AS listed
    FROM raw_market_sales AS s WHERE product IS NOT NULL
)
SELECT brand, count(DISTINCT product) FILTER (listed) AS listed_products,
       count(DISTINCT product) FILTER (NOT listed) AS missing_products,
       coalesce(sum(filled_amt) FILTER (listed), 0)::BIGINT AS listed_amt,
       coalesce(sum(filled_amt) FILTER (NOT listed), 0)::BIGINT AS missing_amt
FROM sales SEMI JOIN stg_product_master USING (brand)
GROUP BY brand
HAVING missing_products > 0
