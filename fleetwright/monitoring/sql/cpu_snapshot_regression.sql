WITH loads AS (SELECT cluster_tag, date_trunc('minute', ts) AS tick,
    avg(metric_value) AS y FROM {{cpu_samples}} GROUP BY ALL),
counters AS (
    SELECT cluster_tag, node_id, date_trunc('minute', ts) AS tick, arg_max(metric_value, ts) AS counter
    FROM {{finite_samples}} WHERE metric = 'range.snapshots.applied-initial' GROUP BY ALL),
gains AS (
    SELECT cluster_tag, later.tick, avg(later.counter - earlier.counter) AS x
    FROM counters later JOIN counters earlier USING (cluster_tag, node_id)
    WHERE earlier.tick = later.tick - INTERVAL 1 MINUTE AND later.counter >= earlier.counter
    GROUP BY ALL)
SELECT cluster_tag, count(*) AS point_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM loads JOIN gains USING (cluster_tag, tick)
GROUP BY cluster_tag
HAVING count(*) >= 5 AND count(DISTINCT x) > 1
