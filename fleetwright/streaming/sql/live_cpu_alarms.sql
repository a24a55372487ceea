SELECT cluster_tag, step_start, floor_cpu
FROM {{cpu_breach_series}}
WHERE breached AND step_start + INTERVAL 10 SECOND <= (SELECT max(ts) - INTERVAL 1 MINUTE FROM {{cpu_samples}})
QUALIFY count(*) OVER (PARTITION BY cluster_tag ORDER BY step_start RANGE INTERVAL 300 SECOND PRECEDING) = 1
