WITH winners AS (
    SELECT * FROM product_master_patch
    WHERE product IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY submitted_at DESC, patch_id DESC) = 1
), patched AS (
    SELECT * FROM stg_product_master
    UNION ALL
    SELECT product, brand, manufacturer, atc, ingredient
    FROM winners ANTI JOIN stg_product_master USING (product)
), facts AS (
    SELECT false AS is_after, item_class_group, filled_amt
    FROM raw_market_sales
    LEFT JOIN stg_product_master USING (product) LEFT JOIN map_atc_group USING (atc)
    UNION ALL
    SELECT true, item_class_group, filled_amt
    FROM raw_market_sales LEFT JOIN patched USING (product) LEFT JOIN map_atc_group USING (atc)
)
SELECT CASE grouping(item_class_group) WHEN 0 THEN 'class' ELSE 'total' END AS scope,
       item_class_group,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       coalesce(sum(filled_amt) FILTER (NOT is_after), 0)::BIGINT AS amt_before,
       coalesce(sum(filled_amt) FILTER (is_after), 0)::BIGINT AS amt_after,
       amt_after - amt_before AS amt_diff, rows_before = rows_after AND amt_diff = 0 AS balanced
FROM facts
GROUP BY ROLLUP (item_class_group)
