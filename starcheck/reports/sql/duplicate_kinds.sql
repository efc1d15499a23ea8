SELECT cust_code, count(*) AS cnt, count(DISTINCT (cust_name, region)) AS variants,
       CASE variants WHEN 1 THEN 'exact_copy' ELSE 'conflict' END AS kind
FROM dim_customer
GROUP BY cust_code
HAVING cnt > 1
