WITH files AS (
    SELECT *, string_split(content, ':') AS parts,
           coalesce(len(parts) = 3 AND NOT list_contains(parts, ''), false) AS is_valid,
           if(is_valid, parts[1], NULL) AS role_type, if(is_valid, parts[2], NULL) AS database_name,
           if(is_valid, parts[3], NULL) AS role_name,
           if(len(string_split(object_key, '_')) = 3, split_part(object_key, '_', 1), NULL) AS cluster_name
    FROM role_files WHERE NOT is_service),
requests AS (
    SELECT *, role_type IN ('readonly', 'dba', 'app', 'ui', 'mode', 'analytics_exporter') AS is_known,
           first_value(if(is_known, database_name, NULL) IGNORE NULLS) OVER (
               PARTITION BY cluster_name, deployment_env, region, account_name, role_name ORDER BY bucket_name,
                   object_key
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS claimed_database
    FROM files)
SELECT bucket_name, object_key, r.cluster_name, role_type, r.database_name, r.role_name,
       CASE WHEN r.cluster_name IS NULL THEN 'bad_name' WHEN NOT is_valid THEN 'malformed'
            WHEN r.database_name = if(d.role_name IS NULL, claimed_database, d.database_name) THEN 'exists'
            WHEN NOT is_known THEN 'unknown_type'
            WHEN d.role_name IS NOT NULL OR claimed_database IS NOT NULL THEN 'conflict' ELSE 'created' END AS outcome
FROM requests r LEFT JOIN db_roles d USING (cluster_name, deployment_env, region, account_name, role_name)
