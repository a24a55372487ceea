WITH watched AS (SELECT cluster_tag, node_id FROM {{flagged_nodes}} WHERE is_old),
waits AS (
    SELECT *, (SELECT count(*) FROM watched w WHERE w.cluster_tag = o.cluster_tag) AS node_count
    FROM operations o SEMI JOIN clusters USING (cluster_tag) WHERE drain_from IS NOT NULL),
readings AS (
    SELECT operation_id, node_id, (epoch_us(ts) - epoch_us(drain_from)) // 60000000 + 1 AS tick,
           arg_max(metric_value, ts) AS reading
    FROM waits JOIN watched USING (cluster_tag) JOIN {{finite_samples}} USING (cluster_tag, node_id)
    WHERE metric = 'sql.conns' AND ts >= drain_from
    GROUP BY operation_id, node_id, tick),
drained AS (
    SELECT operation_id, tick
    FROM (SELECT *, unnest(range(1, timeout_mins + 1)) AS tick FROM waits) LEFT JOIN readings USING (operation_id, tick)
    GROUP BY operation_id, tick, node_count
    HAVING count(*) FILTER (reading <= 1) = node_count)
SELECT operation_id, cluster_tag, node_count, if(min(tick) IS NULL, 'timeout', 'complete') AS outcome,
       min(tick)::INT AS done_minute
FROM waits LEFT JOIN drained USING (operation_id)
GROUP BY operation_id, cluster_tag, node_count
