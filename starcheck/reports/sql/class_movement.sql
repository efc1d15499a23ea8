WITH winners AS (
    SELECT * FROM product_master_patch
    WHERE product IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY submitted_at DESC, patch_id DESC) = 1
), stored AS (
    SELECT product, min(item_class_group) AS class
    FROM stg_product_master JOIN map_atc_group USING (atc) GROUP BY product
), wanted AS (
    SELECT product, min(item_class_group) AS class
    FROM winners LEFT JOIN map_atc_group USING (atc) GROUP BY product
)
SELECT stored.class AS class_before,
       CASE WHEN wanted.product IS NULL THEN stored.class ELSE wanted.class END AS class_after,
       count(DISTINCT s.product) AS product_cnt, count(*) AS sale_rows,
       coalesce(sum(filled_amt), 0)::BIGINT AS amt
FROM raw_market_sales AS s
LEFT JOIN stored ON s.product = stored.product
LEFT JOIN wanted ON s.product = wanted.product
GROUP BY ALL
