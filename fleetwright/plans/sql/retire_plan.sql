WITH saved AS (
    SELECT cluster_tag, instance_id, row_number() OVER (PARTITION BY cluster_tag ORDER BY min(place)) AS turn
    FROM (SELECT cluster_tag, unnest(old_instance_ids) AS instance_id, generate_subscripts(old_instance_ids, 1) AS place
          FROM clusters)
    WHERE instance_id IS NOT NULL GROUP BY cluster_tag, instance_id),
steps AS (
    SELECT s.*, i.instance_id IS NOT NULL AS is_known,
           (SELECT min(node_id) FROM nodes n
            WHERE n.cluster_tag = s.cluster_tag AND split_part(n.address, ':', 1) = i.private_ip) AS node_id,
           unnest([1, 2, 3, 4, 5]) AS step_no,
           unnest(['detach', 'drain', 'stop', 'decommission', 'terminate']) AS step_name
    FROM saved s LEFT JOIN instances i ON i.cluster_tag = s.cluster_tag AND i.instance_id = s.instance_id)
SELECT cluster_tag, instance_id, step_no, step_name, (turn + 11) // 12 AS detach_batch, node_id,
       CASE WHEN NOT is_known THEN 'no_instance' WHEN step_no IN (2, 4) AND node_id IS NULL THEN 'no_node'
            WHEN step_no IN (4, 5) AND cluster_tag IN {{unhealthy_clusters}} THEN 'blocked' ELSE 'ready' END
                AS readiness
FROM steps
