SELECT cluster_tag, node_id,
       CASE WHEN regexp_matches(instance_type, '(m6i|m5|r5)\.') THEN 'linux-amd64'
            WHEN regexp_matches(instance_type, '(m6g|m7g)\.') THEN 'linux-arm64'
            WHEN instance_type IS NOT NULL THEN 'unsupported' END AS architecture,
       CASE WHEN node_id IS NULL OR doctor_output IS NULL THEN 'error'
            WHEN contains(doctor_output, 'No problems found') THEN 'pass' ELSE 'fail' END AS check_result
FROM clusters LEFT JOIN {{node_machines}} USING (cluster_tag)
QUALIFY row_number() OVER (PARTITION BY cluster_tag ORDER BY node_id) = 1
