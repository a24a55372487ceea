WITH judged AS (
    SELECT *, string_split(build_tag[2:], '.') AS parts,
           len(parts) < 2 OR server_version <> parts[1] || '.' || parts[2] AS mismatched
    FROM nodes),
lists AS (
    SELECT cluster_tag, coalesce(list(node_id ORDER BY node_id) FILTER (mismatched), []) AS mismatched_node_ids,
           list_sort(list_distinct(list(build_tag))) AS build_tags,
           CASE WHEN len(build_tags) = 0 THEN 'no_nodes' WHEN len(mismatched_node_ids) > 0 THEN 'server_version'
                WHEN len(build_tags) > 1 THEN 'mixed_tags' END AS reason
    FROM clusters LEFT JOIN judged USING (cluster_tag) GROUP BY cluster_tag)
SELECT cluster_tag, CASE WHEN reason = 'no_nodes' THEN 'error' WHEN reason IS NULL THEN 'pass' ELSE 'fail' END
           AS check_result,
       reason, mismatched_node_ids, build_tags
FROM lists
