WITH gate AS (
    SELECT count(*) > 0 AND count(*) = count(DISTINCT cust_code) AS passed FROM stg_customer
)
SELECT * FROM stg_customer WHERE (SELECT passed FROM gate)
UNION ALL
SELECT * FROM dim_customer WHERE NOT (SELECT passed FROM gate)
