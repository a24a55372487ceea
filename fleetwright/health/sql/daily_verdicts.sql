-- The verdicts of the nine daily checks.
SELECT cluster_tag, 'version_mismatch_check' AS check_type, check_result FROM {{version_mismatch_check}}
UNION ALL SELECT cluster_tag, 'ptr_health_check', check_result FROM {{ptr_health_check}}
UNION ALL SELECT cluster_tag, 'etl_health_check', check_result FROM {{etl_health_check}}
UNION ALL SELECT cluster_tag, 'az_health_check', check_result FROM {{az_health_check}}
UNION ALL SELECT cluster_tag, 'zone_config_health_check', check_result FROM {{zone_config_health_check}}
UNION ALL SELECT cluster_tag, 'backup_health_check', check_result FROM {{backup_health_check}}
UNION ALL SELECT cluster_tag, 'orphan_health_check', check_result FROM {{orphan_health_check}}
UNION ALL SELECT cluster_tag, 'changefeed_health_check', check_result FROM {{changefeed_health_check}}
UNION ALL SELECT cluster_tag, 'asg_health_check', check_result FROM {{asg_health_check}}
