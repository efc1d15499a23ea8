SELECT s.datekey, s.product, m.brand, s.manufacturer, m.atc, m.ingredient, c.item_class_group,
       s.filled_amt
FROM raw_market_sales AS s
LEFT JOIN stg_product_master AS m ON s.product = m.product
LEFT JOIN map_atc_group AS c ON m.atc = c.atc
