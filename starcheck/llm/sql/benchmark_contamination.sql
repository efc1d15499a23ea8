WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT side, id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT side, id,
           unnest([words[i:i + 4] FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM words WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE side = 'item'
), matches AS (
    SELECT id AS doc_id, item_id, count(*) / any_value(size) AS containment
    FROM shingles JOIN items USING (shingle) WHERE side = 'document'
    GROUP BY ALL HAVING containment >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id
