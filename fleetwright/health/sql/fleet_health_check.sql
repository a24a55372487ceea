WITH verdicts AS (
    SELECT 'version_mismatch_check' AS check_type, to_json(v) AS found FROM {{version_mismatch_check}} v
    UNION ALL SELECT 'ptr_health_check', to_json(v) FROM {{ptr_health_check}} v
    UNION ALL SELECT 'etl_health_check', to_json(v) FROM {{etl_health_check}} v
    UNION ALL SELECT 'az_health_check', to_json(v) FROM {{az_health_check}} v
    UNION ALL SELECT 'zone_config_health_check', to_json(v) FROM {{zone_config_health_check}} v
    UNION ALL SELECT 'backup_health_check', to_json(v) FROM {{backup_health_check}} v
    UNION ALL SELECT 'orphan_health_check', to_json(v) FROM {{orphan_health_check}} v
    UNION ALL SELECT 'changefeed_health_check', to_json(v) FROM {{changefeed_health_check}} v
    UNION ALL SELECT 'asg_health_check', to_json(v) FROM {{asg_health_check}} v)
SELECT 'daily-2025-03-14' AS workflow_id, cluster_tag, check_type, region, account_name,
       TIMESTAMP '2025-03-14 12:00:00' AS exec_time, found ->> 'check_result' AS check_result,
       json_merge_patch('{}', found, '{"cluster_tag": null, "check_result": null}')::VARCHAR AS check_output
FROM verdicts JOIN clusters ON cluster_tag = (found ->> 'cluster_tag')
