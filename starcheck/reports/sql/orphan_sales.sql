SELECT * FROM raw_market_sales ANTI JOIN stg_product_master USING (product)
