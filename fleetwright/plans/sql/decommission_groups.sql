SELECT cluster_tag, split_part(server_version, '.', 1) AS major_version, count(*) AS node_count,
       string_agg(node_id::VARCHAR, ' ' ORDER BY node_id) AS node_list,
       any_value(replace(cluster_name, '_', '-') || '-' || deployment_env) AS request_name,
       cluster_tag IN {{unhealthy_clusters}} AS blocked
FROM {{flagged_nodes}} JOIN clusters USING (cluster_tag)
WHERE is_old
GROUP BY cluster_tag, major_version
