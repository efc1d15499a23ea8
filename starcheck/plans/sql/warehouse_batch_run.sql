WITH gate AS (
    SELECT count(*) > 0 AND count(*) = count(DISTINCT cust_code) AS passed FROM stg_customer
), orders AS (
    SELECT amt FROM fct_order_line JOIN stg_customer USING (cust_code)
    WHERE (SELECT passed FROM gate)
)
SELECT 'customer_dim' AS load_name, if(passed, 'Succeeded', 'Failed') AS status,
       if(passed, (SELECT count(*) FROM stg_customer), (SELECT count(*) FROM dim_customer))
           AS stored_rows,
       NULL::BIGINT AS stored_amt, passed::INTEGER AS times_published
FROM gate
UNION ALL
SELECT 'order_fact', if(passed, 'Succeeded', 'Skipped'), (SELECT count(*) FROM orders),
       (SELECT coalesce(sum(amt), 0)::BIGINT FROM orders), passed::INTEGER
FROM gate
UNION ALL
SELECT 'market_fact', 'Succeeded', count(*), coalesce(sum(filled_amt), 0)::BIGINT, 1
FROM raw_market_sales
LEFT JOIN stg_product_master USING (product) LEFT JOIN map_atc_group USING (atc)
