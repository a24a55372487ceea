WITH requests AS (
    SELECT *, role_type IN ('readonly', 'dba', 'app', 'ui', 'mode', 'analytics_exporter') AS is_known,
           first_value(if(is_known, database_name, NULL) IGNORE NULLS) OVER (
               PARTITION BY cluster_name, deployment_env, region, account_name, role_name ORDER BY bucket_name, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS claimed_database
    FROM {{role_lines}} WHERE is_service)
SELECT bucket_name, object_key, line_no, role_type, r.database_name, r.role_name,
       CASE WHEN NOT is_valid THEN 'malformed'
            WHEN r.database_name = if(d.role_name IS NULL, claimed_database, d.database_name) THEN 'exists'
            WHEN NOT is_known THEN 'unknown_type'
            WHEN d.role_name IS NOT NULL OR claimed_database IS NOT NULL THEN 'conflict' ELSE 'created' END AS outcome
FROM requests r LEFT JOIN db_roles d USING (cluster_name, deployment_env, region, account_name, role_name)
