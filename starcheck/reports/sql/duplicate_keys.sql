SELECT * FROM (SELECT cust_code, count(*) AS cnt FROM dim_customer GROUP BY ALL)
WHERE cnt > 1
ORDER BY cnt DESC
