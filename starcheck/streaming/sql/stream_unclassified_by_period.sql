WITH fact AS (
    SELECT s.datekey, s.product, m.brand, s.manufacturer, m.atc, m.ingredient, c.item_class_group,
           s.filled_amt
    FROM raw_market_sales AS s
    LEFT JOIN stg_product_master AS m ON s.product = m.product
    LEFT JOIN map_atc_group AS c ON m.atc = c.atc
)
SELECT datekey, count(*) AS fact_rows, coalesce(sum(filled_amt), 0)::BIGINT AS total_amt,
       coalesce(sum(filled_amt) FILTER (item_class_group IS NULL), 0)::BIGINT AS unclassified_amt,
       coalesce(round_even(unclassified_amt * 10000::HUGEINT / nullif(total_amt, 0), 0) / 10000, 0)
           AS unclassified_share
FROM fact
GROUP BY datekey
