WITH facts AS (
    SELECT cluster_tag, balancer_members,
           (SELECT count(*) FROM {{group_members}} m
            WHERE m.cluster_tag = c.cluster_tag AND health_status = 'Healthy') AS healthy_members,
           coalesce((SELECT list(DISTINCT b.instance_id ORDER BY b.instance_id) FROM unnest(balancer_members) AS u(b)
                     WHERE b.member_state = 'OutOfService' AND b.instance_id IS NOT NULL), []) AS out_of_service_ids
    FROM clusters c WHERE deployment_env <> 'staging')
SELECT cluster_tag,
       CASE WHEN balancer_members IS NULL THEN 'skipped'
            WHEN healthy_members > 0 AND len(out_of_service_ids) > 0 THEN 'fail' ELSE 'pass' END AS check_result,
       CASE WHEN balancer_members IS NULL THEN 'etl_loadbalancer_not_found'
            WHEN healthy_members = 0 THEN 'no_action_needed'
            WHEN len(out_of_service_ids) > 0 THEN 'etl_loadbalancer_refresh_failed'
            ELSE 'etl_loadbalancer_refreshed' END AS reason,
       healthy_members, out_of_service_ids
FROM facts
