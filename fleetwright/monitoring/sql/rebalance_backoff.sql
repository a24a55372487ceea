WITH RECURSIVE periods AS MATERIALIZED (
    SELECT cluster_tag, time_bucket(INTERVAL 5 MINUTE, step_start) AS round_start, min(mean_cpu) AS lowest,
           row_number() OVER (PARTITION BY cluster_tag ORDER BY round_start) AS turn
    FROM {{cpu_breach_series}} GROUP BY cluster_tag, round_start),
rates(cluster_tag, turn, rate_before, rate_after) AS (
    SELECT cluster_tag, 0::BIGINT, rebalance_number, rebalance_number FROM {{snapshot_rates}}
    WHERE rebalance_rate = recovery_rate AND rebalance_number IS NOT NULL
    UNION ALL
    SELECT p.cluster_tag, p.turn, rate_after, if(lowest > 0.5 AND rate_after > 8, rate_after // 2, rate_after)
    FROM rates r JOIN periods p ON p.cluster_tag = r.cluster_tag AND p.turn = r.turn + 1)
SELECT cluster_tag, round_start, lowest AS floor_cpu,
       CASE WHEN lowest <= 0.5 THEN 'none' WHEN rate_before <= 8 THEN 'alert' ELSE 'reduce' END AS action,
       rate_before, rate_after
FROM periods JOIN rates USING (cluster_tag, turn)
