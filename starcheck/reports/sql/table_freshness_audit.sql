WITH RECURSIVE links AS (
    SELECT DISTINCT unnest(source_tables) AS source, target_table AS target FROM load_jobs
), chains AS (
    FROM links
    UNION
    SELECT chains.source, links.target FROM chains JOIN links ON chains.target = links.source
), loads AS (
    SELECT target_table AS table_name,
           max(logged_at) FILTER (step = 'Copy' AND status = 'Succeeded') AS loaded_at,
           max(logged_at) FILTER (step = 'Truncate' AND status = 'Succeeded') AS emptied_at
    FROM load_jobs LEFT JOIN load_log USING (job_id) WHERE target_table IS NOT NULL GROUP BY ALL
), newer AS (
    SELECT own.table_name, first(source ORDER BY behind.loaded_at DESC, source) AS newer_source
    FROM chains
    JOIN loads AS own ON own.table_name = target
    JOIN loads AS behind ON behind.table_name = source AND behind.loaded_at > own.loaded_at
    GROUP BY ALL
)
SELECT table_name,
       CASE WHEN emptied_at > coalesce(loaded_at, '-infinity') THEN 'left_empty'
            WHEN loaded_at IS NULL THEN 'never_loaded'
            WHEN newer_source IS NOT NULL THEN 'outdated' ELSE 'current' END AS state,
       loaded_at,
       date_sub('day', loaded_at, (SELECT max(logged_at) FROM load_log)) AS idle_days,
       newer_source
FROM loads LEFT JOIN newer USING (table_name)
