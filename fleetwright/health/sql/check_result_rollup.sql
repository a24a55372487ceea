SELECT run_date, coalesce(env, '(all)') AS deployment_env, coalesce(step, '(all)') AS check_type,
       count(*) AS verdict_count, count(*) FILTER (check_result = 'pass') AS pass_count,
       count(*) FILTER (check_result = 'fail') AS fail_count, count(*) FILTER (check_result = 'error') AS error_count,
       count(DISTINCT cluster_tag) FILTER (check_result = 'fail') AS failing_clusters,
       fail_count / nullif(pass_count + fail_count, 0) AS fail_share
FROM (SELECT exec_time::DATE AS run_date, coalesce(deployment_env, '(unknown)') AS env, check_type AS step,
             check_result, cluster_tag
      FROM {{check_results_append}} LEFT JOIN clusters USING (cluster_tag))
GROUP BY run_date, CUBE (env, step)
