SELECT operation_id, node_id, cluster_tag, row_number() OVER (PARTITION BY operation_id ORDER BY node_id) AS turn_no,
       instance_id, if(regexp_matches(instance_type, '(m6i|m5|r5)\.'), 'linux-amd64', 'linux-arm64') AS architecture,
       'v' || target_version || '.' || architecture || '.tgz' AS package_name,
       turn_no = 1 AND min_size = desired_capacity AND min_size > 2 AS lowers_min,
       if(min_size = desired_capacity AND min_size > 2, min_size - 1, min_size) AS min_size_after
FROM operations JOIN clusters USING (cluster_tag) JOIN {{node_machines}} USING (cluster_tag)
WHERE operation_type = 'upgrade' AND status = 'running'
