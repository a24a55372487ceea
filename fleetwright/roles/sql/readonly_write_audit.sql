SELECT cluster_name, deployment_env, region, account_name, role_name,
       list_sort(list_distinct(list(role_type))) AS declared_types,
       CASE WHEN len(declared_types) = 0 THEN 'undeclared'
            WHEN list_contains(declared_types, 'readonly') THEN 'readonly_can_write' ELSE 'ok' END AS finding
FROM db_roles
LEFT JOIN {{role_lines}} USING (cluster_name, deployment_env, region, account_name, role_name, database_name)
GROUP BY cluster_name, deployment_env, region, account_name, role_name
