SELECT product, manufacturer, count(*) AS sale_rows, sum(filled_amt)::BIGINT AS amt,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM raw_market_sales ANTI JOIN stg_product_master USING (product)
GROUP BY ALL
