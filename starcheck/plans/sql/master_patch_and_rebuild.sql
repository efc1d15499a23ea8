WITH winners AS (
    SELECT * FROM product_master_patch
    WHERE product IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY submitted_at DESC, patch_id DESC) = 1
), patched AS (
    SELECT * FROM stg_product_master
    UNION ALL
    SELECT product, brand, manufacturer, atc, ingredient
    FROM winners ANTI JOIN stg_product_master USING (product)
)
SELECT s.datekey, s.product, m.brand, s.manufacturer, m.atc, m.ingredient, c.item_class_group,
       s.filled_amt
FROM raw_market_sales AS s
LEFT JOIN patched AS m ON s.product = m.product
LEFT JOIN map_atc_group AS c ON m.atc = c.atc
