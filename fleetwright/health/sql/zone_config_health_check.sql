SELECT cluster_tag,
       CASE WHEN raw_config_sql IS NULL THEN 'error'
            WHEN contains(raw_config_sql, 'num_replicas = 5') THEN 'pass' ELSE 'fail' END AS check_result,
       coalesce(raw_config_sql, 'db_connection_error') AS check_output
FROM clusters
