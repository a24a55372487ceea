WITH sides AS (
    SELECT cluster_tag, list(node_id ORDER BY node_id) FILTER (NOT is_old) AS new_ids,
           list(node_id) FILTER (is_old) AS old_ids
    FROM {{flagged_nodes}} GROUP BY cluster_tag)
SELECT cluster_tag, job_id, coordinator_id, coalesce(list_contains(old_ids, coordinator_id), false) AS on_old_node,
       new_ids[(row_number() OVER (PARTITION BY cluster_tag ORDER BY job_id) - 1) % len(new_ids) + 1] AS target_node_id
FROM {{current_changefeeds}} JOIN clusters USING (cluster_tag) LEFT JOIN sides USING (cluster_tag)
WHERE status NOT IN ('failed', 'canceled') AND len(old_instance_ids) > 0
