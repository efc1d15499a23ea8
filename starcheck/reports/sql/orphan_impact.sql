SELECT product, manufacturer, sum(filled_amt)::BIGINT AS amt
FROM raw_market_sales ANTI JOIN stg_product_master USING (product)
GROUP BY ALL
ORDER BY amt DESC NULLS LAST
