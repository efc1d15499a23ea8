WITH codes AS (
    SELECT count(*) AS copies, count(DISTINCT (cust_name, region)) AS variants
    FROM dim_customer WHERE cust_code IS NOT NULL GROUP BY cust_code
)
SELECT copies, count(*) AS key_cnt, count(*) FILTER (variants = 1) AS exact_key_cnt,
       key_cnt * (copies - 1) AS surplus_rows
FROM codes
GROUP BY copies
