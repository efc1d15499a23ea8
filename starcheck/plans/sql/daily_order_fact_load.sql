WITH gate AS (
    SELECT count(*) > 0 AND count(*) = count(DISTINCT cust_code) AS passed FROM stg_customer
)
SELECT order_no, cust_code, cust_name, region, qty, amt
FROM fct_order_line JOIN stg_customer USING (cust_code)
WHERE (SELECT passed FROM gate)
