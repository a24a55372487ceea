WITH shrinking AS (
    SELECT operation_id, cluster_tag, member_count - target_capacity AS surplus, unnest([0, 1, 2]) AS zone_index,
           unnest([region || 'a', region || 'b', region || 'c']) AS availability_zone
    FROM operations JOIN clusters USING (cluster_tag) JOIN {{group_balance_audit}} USING (cluster_tag)
    WHERE status = 'running' AND target_capacity < member_count)
SELECT operation_id, instance_id, cluster_tag, availability_zone,
       row_number() OVER (PARTITION BY operation_id, availability_zone
                          ORDER BY if(lifecycle_state = 'InService', launch_time, NULL) NULLS LAST, instance_id)
           AS zone_rank
FROM shrinking JOIN {{group_members}} USING (cluster_tag, availability_zone)
QUALIFY zone_rank <= surplus // 3 + (zone_index < surplus % 3)::INT
