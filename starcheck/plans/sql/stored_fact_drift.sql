WITH winners AS (
    SELECT product, brand, manufacturer, atc, ingredient FROM product_master_patch
    WHERE product IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY submitted_at DESC, patch_id DESC) = 1
), patched AS (
    FROM winners UNION ALL FROM stg_product_master ANTI JOIN winners USING (product)
), old_fact AS (
    SELECT datekey, s.product, brand, s.manufacturer, m.atc, ingredient, item_class_group, filled_amt
    FROM raw_market_sales AS s
    LEFT JOIN stg_product_master AS m USING (product) LEFT JOIN map_atc_group USING (atc)
), new_fact AS (
    SELECT datekey, s.product, brand, s.manufacturer, m.atc, ingredient, item_class_group, filled_amt
    FROM raw_market_sales AS s
    LEFT JOIN patched AS m USING (product) LEFT JOIN map_atc_group USING (atc)
), sides AS (
    SELECT 'patched' AS state, 'stored' AS side, * FROM old_fact
    UNION ALL SELECT 'patched', 'due', * FROM new_fact
    UNION ALL SELECT 'patched', 'shared', * FROM (FROM old_fact INTERSECT ALL FROM new_fact)
    UNION ALL SELECT 'rebuilt', unnest(['stored', 'due', 'shared']), * FROM new_fact
)
SELECT state, datekey, item_class_group,
       count(*) FILTER (side = 'stored') AS stored_rows,
       count(*) FILTER (side = 'due') AS due_rows,
       count(*) FILTER (side = 'shared') AS shared_rows,
       coalesce(sum(filled_amt) FILTER (side = 'stored'), 0)::BIGINT AS stored_amt,
       coalesce(sum(filled_amt) FILTER (side = 'due'), 0)::BIGINT AS due_amt,
       NOT (stored_rows = due_rows AND due_rows = shared_rows) AS stale
FROM sides GROUP BY state, datekey, item_class_group
