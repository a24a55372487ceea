SELECT cluster_tag,
       left(sha256(to_json([cluster_tag, 'upgrade', '2025-03-14 12:00:00'])::VARCHAR), 32)
           ::UUID::VARCHAR AS operation_id,
       cluster_name, deployment_env, region, 'upgrade' AS operation_type, 'scheduler' AS operator_name,
       'running' AS status, TIMESTAMP '2025-03-14 12:00:00' AS created_at
FROM clusters LEFT JOIN operations USING (cluster_tag)
GROUP BY cluster_tag, cluster_name, deployment_env, region
HAVING count(*) FILTER (operations.status IN ('running', 'paused')) = 0
