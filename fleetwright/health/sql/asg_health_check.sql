SELECT cluster_tag,
       if(bool_or(health_status = 'Unhealthy' OR lifecycle_state = 'Standby'), 'fail', 'pass') AS check_result,
       count(instance_id) AS member_count,
       coalesce(list(instance_id ORDER BY instance_id) FILTER (health_status = 'Unhealthy'), []) AS unhealthy_ids,
       coalesce(list(instance_id ORDER BY instance_id) FILTER (lifecycle_state = 'Standby'), []) AS standby_ids
FROM clusters LEFT JOIN {{group_members}} USING (cluster_tag)
GROUP BY cluster_tag
