WITH winners AS (
    SELECT * FROM product_master_patch
    WHERE product IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY submitted_at DESC, patch_id DESC) = 1
)
SELECT product, brand, manufacturer, atc, ingredient,
       CASE WHEN product IN (SELECT product FROM stg_product_master) THEN 'replaced'
            ELSE 'inserted' END AS action,
       patch_id
FROM winners
UNION ALL
SELECT *, 'kept', NULL FROM stg_product_master ANTI JOIN winners USING (product)
