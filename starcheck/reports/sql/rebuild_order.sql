WITH RECURSIVE links AS (
    SELECT DISTINCT source, target
    FROM (SELECT unnest(source_tables) AS source, target_table AS target FROM load_jobs)
    WHERE source <> target
), names(table_name) AS (
    SELECT target_table FROM load_jobs UNION SELECT unnest(source_tables) FROM load_jobs
), chains AS (
    SELECT source, target FROM links
    UNION
    SELECT c.source, l.target FROM chains AS c JOIN links AS l ON l.source = c.target
), stuck AS (
    SELECT target FROM chains WHERE source IN (SELECT source FROM chains WHERE source = target)
), depths AS (
    SELECT table_name, 0 AS depth FROM names WHERE table_name NOT IN (SELECT target FROM stuck)
    UNION
    SELECT l.target, d.depth + 1
    FROM depths AS d JOIN links AS l ON l.source = d.table_name
    WHERE l.target NOT IN (SELECT target FROM stuck)
)
SELECT table_name, (SELECT count(*) FROM links WHERE target = table_name) AS source_cnt,
       (SELECT max(depth) FROM depths WHERE depths.table_name = names.table_name) AS wave,
       table_name IN (SELECT target FROM stuck) AS blocked
FROM names
WHERE table_name IS NOT NULL
