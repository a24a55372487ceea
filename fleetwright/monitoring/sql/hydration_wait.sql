WITH watched AS (
    SELECT DISTINCT n.cluster_tag, n.node_id
    FROM nodes n JOIN {{group_members}} m USING (cluster_tag) JOIN clusters c USING (cluster_tag)
    WHERE m.private_ip = split_part(n.address, ':', 1)
      AND NOT coalesce(list_contains(c.old_instance_ids, m.instance_id), false)),
waits AS (
    SELECT *, (SELECT count(*) FROM watched w WHERE w.cluster_tag = o.cluster_tag) AS node_count
    FROM operations o SEMI JOIN clusters USING (cluster_tag) WHERE hydration_from IS NOT NULL),
readings AS (
    SELECT operation_id, node_id, (epoch_us(ts) - epoch_us(hydration_from)) // 60000000 + 1 AS tick,
           arg_max(metric_value, ts) AS reading,
           coalesce(lag(reading) OVER (PARTITION BY operation_id, node_id ORDER BY tick), 0) AS previous
    FROM waits JOIN watched USING (cluster_tag) JOIN {{finite_samples}} USING (cluster_tag, node_id)
    WHERE metric = 'range.snapshots.applied-initial' AND ts >= hydration_from
    GROUP BY operation_id, node_id, tick),
quiet AS (
    SELECT operation_id, tick
    FROM (SELECT *, unnest(range(1, timeout_mins + 1)) AS tick FROM waits) LEFT JOIN readings USING (operation_id, tick)
    GROUP BY operation_id, tick, node_count
    HAVING count(*) FILTER ((reading - previous) / 60 < 0.75) = node_count),
done AS (
    SELECT operation_id, min(b.tick)::INT AS done_minute
    FROM quiet a JOIN quiet b USING (operation_id) WHERE b.tick = a.tick + 1 GROUP BY operation_id)
SELECT operation_id, cluster_tag, node_count, if(done_minute IS NULL, 'timeout', 'complete') AS outcome, done_minute
FROM waits LEFT JOIN done USING (operation_id)
