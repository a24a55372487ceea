WITH hosts AS (
    SELECT *, list_transform(string_split(crontab, E'\n'), lambda line: rtrim(line, E' \t\r')) AS lines
    FROM {{flagged_nodes}}),
targets AS (
    SELECT cluster_tag, node_id AS target_node_id, coalesce(lines, []) AS present FROM hosts WHERE NOT is_old
    QUALIFY row_number() OVER (PARTITION BY cluster_tag ORDER BY node_id) = 1),
sources AS (FROM hosts WHERE is_old AND crontab IS NOT NULL),
entries AS (
    SELECT cluster_tag, node_id, 'cron' AS entry_kind, unnest(lines) AS entry FROM sources
    UNION SELECT cluster_tag, node_id, 'script', unnest(script_files) FROM sources)
SELECT cluster_tag, entry_kind, entry, target_node_id, count(*) AS source_count
FROM entries JOIN targets USING (cluster_tag)
WHERE if(entry_kind = 'script', contains(entry, '.sh'),
         entry <> '' AND NOT starts_with(entry, '#') AND NOT list_contains(present, entry))
GROUP BY ALL
