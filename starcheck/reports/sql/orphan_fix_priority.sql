WITH missing AS (
    SELECT product, coalesce(sum(filled_amt), 0)::BIGINT AS amt
    FROM raw_market_sales ANTI JOIN stg_product_master USING (product)
    WHERE product IS NOT NULL GROUP BY product
), ranked AS (
    SELECT product, row_number() OVER places AS place, amt,
           (sum(amt) OVER places)::BIGINT AS fixed_amt,
           (sum(amt) OVER () - sum(amt) OVER places)::BIGINT AS remaining_amt
    FROM missing
    WINDOW places AS (ORDER BY amt DESC, product)
)
SELECT *, coalesce(remaining_amt / (SELECT nullif(sum(filled_amt), 0) FROM raw_market_sales), 0)
           AS remaining_share
FROM ranked
