SELECT cluster_tag, time_bucket(INTERVAL 10 SECOND, ts) AS step_start, count(*) AS sample_count,
       avg(metric_value) AS mean_cpu,
       min(mean_cpu) OVER (PARTITION BY cluster_tag ORDER BY step_start RANGE INTERVAL 290 SECOND PRECEDING)
           AS floor_cpu,
       floor_cpu > 0.5 AS breached
FROM {{cpu_samples}}
GROUP BY cluster_tag, step_start
