WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[i:i + 2] FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM words WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT ours.doc_id, theirs.doc_id AS other_id
    FROM sized AS ours JOIN sized AS theirs USING (shingle) WHERE ours.doc_id <> theirs.doc_id
    GROUP BY ours.doc_id, theirs.doc_id, ours.size, theirs.size
    HAVING 100 * count(*) >= 90 * (ours.size + theirs.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reachable.doc_id) AS n_shingles,
       min(other_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = reachable.doc_id) AS n_links
FROM reachable GROUP BY doc_id
