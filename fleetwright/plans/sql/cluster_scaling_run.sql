WITH scalings AS (
    SELECT operation_id, cluster_tag, created_at, first_failed_gate, action, action IN ('grow', 'shrink', 'none') AS goes_on
    FROM operations JOIN {{capacity_plan}} USING (operation_id, cluster_tag) JOIN {{repave_pre_check}} USING (cluster_tag)
    WHERE operation_type = 'scale' AND target_capacity IS NOT NULL
), saves AS (
    SELECT cluster_tag, if(action = 'shrink', chosen, []) AS saved
    FROM scalings LEFT JOIN (
        SELECT operation_id, list(instance_id ORDER BY availability_zone, zone_rank) AS chosen
        FROM {{scale_down_selection}} GROUP BY ALL) USING (operation_id)
    WHERE goes_on AND saved IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cluster_tag ORDER BY created_at DESC, operation_id DESC) = 1
), after_saving AS (
    SELECT clusters.* REPLACE (coalesce(saved, old_instance_ids) AS old_instance_ids)
    FROM clusters LEFT JOIN saves USING (cluster_tag)
), planned AS (
    WITH clusters AS (FROM after_saving)
    SELECT cluster_tag, 'standby' AS kind FROM {{standby_exit_batches}}
    UNION ALL SELECT cluster_tag, 'balancer' FROM {{balancer_refresh_plan}}
    UNION ALL SELECT cluster_tag, 'cron' FROM {{crontab_migration}}
    UNION ALL SELECT cluster_tag, 'pause' FROM {{changefeed_pause_resume_plan}} WHERE plan_mode = 'pause_for_move'
    UNION ALL SELECT cluster_tag, 'move' FROM {{changefeed_coordinator_moves}} WHERE on_old_node
    UNION ALL SELECT cluster_tag, 'decommission' FROM {{decommission_groups}}
    UNION ALL SELECT cluster_tag, 'retire' FROM {{retire_plan}} WHERE readiness = 'ready'
)
SELECT operation_id, cluster_tag, first_failed_gate AS failed_gate, action AS capacity_action,
       if(goes_on, old_instance_ids, NULL) AS saved_ids,
       if(goes_on, count(*) FILTER (kind = 'standby'), NULL) AS standby_exits,
       if(goes_on, count(*) FILTER (kind = 'balancer'), NULL) AS balancer_changes,
       if(goes_on, count(*) FILTER (kind = 'cron'), NULL) AS cron_entries,
       if(goes_on, count(*) FILTER (kind = 'pause'), NULL) AS jobs_to_pause,
       if(goes_on, count(*) FILTER (kind = 'move'), NULL) AS jobs_on_old_nodes,
       if(goes_on, count(*) FILTER (kind = 'decommission'), NULL) AS decommission_requests,
       if(goes_on, count(*) FILTER (kind = 'retire'), NULL) AS retire_steps_ready
FROM scalings JOIN after_saving USING (cluster_tag) LEFT JOIN planned USING (cluster_tag)
GROUP BY operation_id, cluster_tag, first_failed_gate, action, goes_on, old_instance_ids
