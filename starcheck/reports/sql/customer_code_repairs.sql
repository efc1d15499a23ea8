WITH unknown AS (
    SELECT cust_code, ltrim(regexp_replace(cust_code, '[ \t\n\r]', '', 'g'), '0') AS digits,
           count(*) AS line_cnt, coalesce(sum(amt), 0)::BIGINT AS amt
    FROM fct_order_line ANTI JOIN stg_customer USING (cust_code)
    WHERE cust_code IS NOT NULL GROUP BY cust_code
), meant AS (
    SELECT ltrim(regexp_replace(cust_code, '[ \t\n\r]', '', 'g'), '0') AS digits,
           min(cust_code) AS meant_code
    FROM stg_customer GROUP BY digits HAVING count(DISTINCT cust_code) = 1 AND digits <> ''
)
SELECT cust_code, meant_code, line_cnt, amt FROM unknown LEFT JOIN meant USING (digits)
