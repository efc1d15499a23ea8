WITH sales AS (
    SELECT *, try_cast(datekey[1:4] AS INT) * 12 + try_cast(datekey[5:6] AS INT) AS month_no
    FROM raw_market_sales WHERE regexp_full_match(datekey, '[0-9]{4}(0[1-9]|1[0-2])01')
), brands AS (
    SELECT product, min(brand) AS brand FROM stg_product_master WHERE brand IS NOT NULL GROUP BY ALL
), monthly AS (
    SELECT brand, month_no, coalesce(sum(filled_amt), 0)::BIGINT AS sold
    FROM sales JOIN brands USING (product) GROUP BY ALL
)
SELECT earlier.brand, months.datekey, coalesce(later.sold, 0) AS amt, earlier.sold AS prev_amt,
       (amt - prev_amt) / prev_amt AS change
FROM monthly AS earlier
JOIN (SELECT DISTINCT datekey, month_no FROM sales) AS months
    ON months.month_no = earlier.month_no + 1
LEFT JOIN monthly AS later ON later.brand = earlier.brand AND later.month_no = months.month_no
WHERE prev_amt > 0 AND 2 * abs(amt - prev_amt) > prev_amt
