SELECT cust_code, 'repeated' AS alert
FROM dim_customer WHERE cust_code IS NOT NULL GROUP BY cust_code HAVING count(*) > 1
UNION ALL
SELECT cust_code, 'conflict'
FROM dim_customer WHERE cust_code IS NOT NULL
GROUP BY cust_code HAVING count(DISTINCT (cust_name, region)) > 1
UNION ALL
SELECT DISTINCT cust_code, 'null_key' FROM dim_customer WHERE cust_code IS NULL
