SELECT l_orderkey, l_linenumber, count(*) AS cnt, count(DISTINCT (l_partkey, l_suppkey)) AS variants
FROM lineitem
GROUP BY l_orderkey, l_linenumber
HAVING cnt > 1
