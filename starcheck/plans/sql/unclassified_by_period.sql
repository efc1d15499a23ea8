SELECT s.datekey, coalesce(sum(filled_amt), 0)::BIGINT AS total_amt,
       coalesce(sum(filled_amt) FILTER (item_class_group IS NULL), 0)::BIGINT AS unclassified_amt,
       coalesce(sum(filled_amt) FILTER (m.product IS NULL), 0)::BIGINT AS no_master_amt,
       coalesce(sum(filled_amt) FILTER (m.product IS NOT NULL AND m.atc IS NULL), 0)::BIGINT
           AS no_atc_amt,
       coalesce(sum(filled_amt) FILTER (m.atc IS NOT NULL AND c.atc IS NULL), 0)::BIGINT
           AS no_map_amt,
       coalesce(sum(filled_amt) FILTER (c.atc IS NOT NULL AND item_class_group IS NULL), 0)::BIGINT
           AS blank_class_amt,
       coalesce(round_even(unclassified_amt * 10000::HUGEINT / nullif(total_amt, 0), 0) / 10000, 0)
           AS unclassified_share
FROM raw_market_sales AS s
LEFT JOIN stg_product_master AS m ON s.product = m.product
LEFT JOIN map_atc_group AS c ON m.atc = c.atc
GROUP BY s.datekey
