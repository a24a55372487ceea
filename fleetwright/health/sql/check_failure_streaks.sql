WITH ordered AS (
    SELECT *, check_result = 'fail' AS failed, check_result <> lag(check_result) OVER history AS flipped,
           count(*) FILTER (check_result = 'pass') OVER history AS passes_so_far,
           count(*) FILTER (check_result = 'pass') OVER (PARTITION BY cluster_tag, check_type) AS passes
    FROM {{check_results_append}}
    WHERE check_result IN ('pass', 'fail')
    WINDOW history AS (PARTITION BY cluster_tag, check_type ORDER BY exec_time, workflow_id)),
streaks AS (
    SELECT *, count(*) FILTER (failed) OVER (PARTITION BY cluster_tag, check_type, passes_so_far) AS streak,
           failed AND passes_so_far = passes AS is_current
    FROM ordered)
SELECT cluster_tag, check_type, count(*) AS verdict_count, count(*) FILTER (failed) AS fail_count,
       count(*) FILTER (flipped) AS flip_count, max(streak) AS longest_streak,
       count(*) FILTER (is_current) AS current_streak, min(exec_time) FILTER (is_current) AS failing_since
FROM streaks
GROUP BY cluster_tag, check_type
