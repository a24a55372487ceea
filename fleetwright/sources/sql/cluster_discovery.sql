SELECT deployment_env, region, split_part(group_name, '_' || deployment_env || '-', 1) AS cluster_name,
       count(DISTINCT group_name) AS group_count,
       row_number() OVER (PARTITION BY deployment_env, region ORDER BY cluster_name) AS list_no
FROM {{group_entries}}
WHERE list_contains(json_extract_string(entry, '$.Tags[*].Key'), 'db_cluster_name')
GROUP BY deployment_env, region, cluster_name
