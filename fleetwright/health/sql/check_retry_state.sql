WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY workflow_id, cluster_tag ORDER BY exec_time) AS attempt_no
    FROM (SELECT DISTINCT * FROM check_attempts)),
counted AS (
    SELECT *, attempt_no - 1 - coalesce(max(attempt_no) FILTER (step_status <> 'Failure') OVER earlier, 0) AS retries,
           if(retries > 3, 'Failed', step_status) AS status
    FROM numbered
    WINDOW earlier AS (PARTITION BY workflow_id, cluster_tag ORDER BY attempt_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT workflow_id, cluster_tag, check_type, exec_time, status, retries::INT AS retry_count,
       attempt_no AS attempts_applied
FROM counted
WINDOW run AS (PARTITION BY workflow_id, cluster_tag)
QUALIFY attempt_no = coalesce(min(attempt_no) FILTER (status = 'Failed') OVER run, max(attempt_no) OVER run)
