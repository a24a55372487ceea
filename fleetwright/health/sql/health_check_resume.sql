WITH steps(step_no, check_type) AS (
    VALUES (1, 'version_mismatch_check'), (2, 'ptr_health_check'), (3, 'etl_health_check'), (4, 'az_health_check'),
           (5, 'zone_config_health_check'), (6, 'backup_health_check'), (7, 'orphan_health_check'),
           (8, 'changefeed_health_check'), (9, 'asg_health_check'))
SELECT s.workflow_id, s.cluster_tag, pending.step_no, pending.check_type,
       if(outcome = 'abandoned', NULL, v.check_result) AS check_result, outcome
FROM {{check_retry_state}} s
LEFT JOIN steps reached USING (check_type)
JOIN steps pending ON pending.step_no >= coalesce(reached.step_no + (s.status = 'Success')::INT, 1)
CROSS JOIN (SELECT CASE WHEN s.status <> 'Failure' OR s.retry_count <> 3 THEN 'ran'
                        WHEN pending.step_no = coalesce(reached.step_no, 1) THEN 'last_try'
                        ELSE 'abandoned' END AS outcome)
LEFT JOIN {{daily_verdicts}} v ON v.cluster_tag = s.cluster_tag AND v.check_type = pending.check_type
WHERE s.status <> 'Failed'
