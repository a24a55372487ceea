WITH listed AS (
    SELECT cluster_tag, instance_id, lifecycle_state, health_status
    FROM {{ingest_scaling_groups}} JOIN clusters USING (account_name, region, group_name)
), groups AS (
    SELECT cluster_tag, count(instance_id) FILTER (health_status = 'Healthy') AS healthy,
           list(instance_id) FILTER (instance_id IS NOT NULL
                                     AND (health_status = 'Unhealthy' OR lifecycle_state = 'Standby')) AS unwell
    FROM listed GROUP BY ALL
), landed_nodes AS (
    SELECT cluster_tag, count(*) AS node_count, list(ip_address) AS ips FROM {{ingest_nodes}} GROUP BY ALL
), machines AS (
    SELECT cluster_tag, if(region = 'us-west-2', region, 'eu-west-1') AS home, node_count, ips,
           instance_id, private_ip, availability_zone AS zone
    FROM clusters LEFT JOIN landed_nodes USING (cluster_tag)
    LEFT JOIN (FROM {{ingest_instances}} WHERE is_live) USING (cluster_tag)
), idle AS (
    SELECT cluster_tag, list(instance_id) AS idle_ids
    FROM {{ingest_balancer_health}} WHERE member_state = 'OutOfService' GROUP BY ALL
), disks AS (
    SELECT cluster_tag, instance_id, [size_gib, iops, throughput]::VARCHAR AS kind,
           kind <> first(kind) OVER (PARTITION BY cluster_tag ORDER BY instance_id, volume_id) AS differs
    FROM listed JOIN {{ingest_volumes}} USING (instance_id)
), verdicts(cluster_tag, check_type, check_result, ids) AS (
    SELECT cluster_tag, 'asg_health_check',
           CASE WHEN healthy IS NULL THEN 'error' WHEN unwell IS NULL THEN 'pass' ELSE 'fail' END, unwell
    FROM clusters LEFT JOIN groups USING (cluster_tag)
    UNION ALL
    SELECT cluster_tag, 'az_health_check',
           if(count(*) FILTER (zone = home || 'a') = count(*) FILTER (zone = home || 'b')
              AND count(*) FILTER (zone = home || 'b') = count(*) FILTER (zone = home || 'c'), 'pass', 'fail'), NULL
    FROM machines GROUP BY cluster_tag
    UNION ALL
    SELECT cluster_tag, 'orphan_health_check',
           CASE WHEN node_count IS NULL THEN 'error'
                WHEN count(instance_id) = node_count AND NOT bool_or(is_orphan) THEN 'pass' ELSE 'fail' END,
           list(instance_id) FILTER (is_orphan)
    FROM (SELECT *, list_contains(ips, private_ip) IS NOT TRUE AS is_orphan FROM machines)
    GROUP BY cluster_tag, node_count
    UNION ALL
    SELECT cluster_tag, 'etl_health_check',
           CASE WHEN cluster_tag NOT IN (SELECT cluster_tag FROM {{usable_pages}}
                                         WHERE endpoint = 'balancer_health' AND cluster_tag IS NOT NULL) THEN 'skipped'
                WHEN healthy IS NULL THEN 'error' WHEN healthy > 0 AND idle_ids IS NOT NULL THEN 'fail' ELSE 'pass' END,
           idle_ids
    FROM clusters LEFT JOIN groups USING (cluster_tag) LEFT JOIN idle USING (cluster_tag)
    WHERE deployment_env <> 'staging'
    UNION ALL
    SELECT cluster_tag, 'volume_mismatch_health_check', if(bool_or(differs), 'fail', 'pass'),
           list(instance_id) FILTER (differs)
    FROM disks GROUP BY cluster_tag
)
SELECT cluster_tag, check_type, check_result, coalesce(list_sort(list_distinct(ids)), []) AS flagged_ids FROM verdicts
