WITH RECURSIVE links AS (
    SELECT DISTINCT source, target
    FROM (SELECT unnest(source_tables) AS source, target_table AS target FROM load_jobs)
    WHERE source <> target
), chains(source, target, hops) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM links
    UNION ALL
    SELECT DISTINCT l.source, c.target, c.hops + 1
    FROM chains AS c JOIN links AS l ON l.target = c.source
    ANTI JOIN recurring.chains AS seen ON seen.source = l.source AND seen.target = c.target
)
SELECT target AS table_name, source AS upstream_table, hops,
       source NOT IN (SELECT target FROM links) AS is_origin
FROM chains
WHERE source <> target
