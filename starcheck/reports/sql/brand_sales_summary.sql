WITH fact AS (
    SELECT s.datekey, s.product, m.brand, s.manufacturer, m.atc, m.ingredient, c.item_class_group,
           s.filled_amt
    FROM raw_market_sales AS s
    LEFT JOIN stg_product_master AS m ON s.product = m.product
    LEFT JOIN map_atc_group AS c ON m.atc = c.atc
)
SELECT product, brand, manufacturer, atc, item_class_group,
       (sign(sum(filled_amt)) * ((abs(sum(filled_amt)) + 500000) // 1000000))::BIGINT AS amt_m
FROM fact
WHERE datekey = '20260101' AND contains(manufacturer, 'Oxquilon') AND contains(product, 'Quorvexil')
GROUP BY ALL
ORDER BY amt_m DESC NULLS LAST
