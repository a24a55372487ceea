SELECT operation_id, node_id, step_no, step_name, cluster_tag, turn_no, instance_id,
       CASE WHEN step_no = 2 THEN if(lowers_min, 'ready', 'not_needed')
            WHEN instance_id IS NULL THEN 'no_instance' ELSE 'ready' END AS readiness
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step_no,
             unnest(['install', 'lower_minimum', 'enter_standby', 'drain', 'exit_standby']) AS step_name
      FROM {{in_place_upgrade_plan}})
