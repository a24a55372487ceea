SELECT workflow_id, cluster_tag, check_type, exec_time, check_result, check_output,
       count(*) OVER verdict - 1 AS refused_count
FROM (SELECT DISTINCT * FROM check_attempts WHERE check_result IS NOT NULL)
WINDOW verdict AS (PARTITION BY workflow_id, cluster_tag, check_type)
QUALIFY exec_time = min(exec_time) OVER verdict
