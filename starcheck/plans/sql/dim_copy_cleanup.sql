SELECT * FROM (SELECT DISTINCT * FROM dim_customer WHERE cust_code IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY cust_code) = 1
