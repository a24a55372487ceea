SELECT workflow_id, cluster_tag, check_type, check_result, coalesce(check_output, '') AS check_output
FROM {{check_results_append}}
WHERE check_result = 'fail' AND cluster_tag <> 'test_prod'
