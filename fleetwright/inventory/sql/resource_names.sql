WITH named AS (
    SELECT *, CASE WHEN cluster_name = 'order_ledger' OR starts_with(cluster_name, 'billing_flow_')
                   THEN replace(trim(cluster_name, ' '), '_', '-') ELSE cluster_name END AS normal_name,
           replace(normal_name, '_', '-') AS dashed, left(dashed || '-db-etl', 32) AS balancer_name
    FROM clusters)
SELECT cluster_tag, normal_name, normal_name || '_' || deployment_env AS tag_value,
       dashed || '-' || deployment_env AS dashed_name, balancer_name,
       dashed || '-admin.' || if(deployment_env = 'staging', 'staging', 'prod') || '.example' AS admin_host,
       count(*) OVER (PARTITION BY account_name, region, balancer_name) AS sharing_count
FROM named
