WITH job_waits AS (
    SELECT operation_id, cluster_tag, unnest(['pause', 'resume']) AS wait_kind,
           unnest([pause_from, resume_from]) AS started
    FROM operations),
job_minutes AS (
    SELECT operation_id, wait_kind, minute_no, cluster_tag, started + to_minutes(minute_no) AS checked_at,
           count(job_id) FILTER (ended_at IS NULL OR ended_at > started + to_minutes(minute_no)) AS pending_count,
           CASE WHEN bool_or(outcome = 'error' AND ended_at <= started + to_minutes(minute_no)) THEN 'error'
                WHEN pending_count = 0 THEN 'complete' WHEN minute_no = 5 THEN 'timeout' ELSE 'waiting' END AS state
    FROM (SELECT *, unnest(range(1, 6)) AS minute_no FROM job_waits)
    LEFT JOIN {{changefeed_wait_outcomes}} USING (operation_id, wait_kind)
    WHERE started + to_minutes(minute_no) <= (SELECT max(polled_at) FROM job_polls)
    GROUP BY operation_id, wait_kind, minute_no, cluster_tag, started),
node_waits AS (
    SELECT w.*, 'hydration' AS wait_kind, hydration_from AS started, timeout_mins,
           'range.snapshots.applied-initial' AS metric
    FROM {{hydration_wait}} w JOIN operations USING (operation_id)
    UNION ALL
    SELECT w.*, 'drain', drain_from, timeout_mins, 'sql.conns'
    FROM {{connection_drain_wait}} w JOIN operations USING (operation_id)),
watched AS (
    SELECT DISTINCT 'hydration' AS wait_kind, n.cluster_tag, n.node_id
    FROM nodes n JOIN {{group_members}} m USING (cluster_tag) JOIN clusters c USING (cluster_tag)
    WHERE m.private_ip = split_part(n.address, ':', 1)
      AND NOT coalesce(list_contains(c.old_instance_ids, m.instance_id), false)
    UNION ALL
    SELECT 'drain', cluster_tag, node_id FROM {{flagged_nodes}} WHERE is_old),
readings AS (
    SELECT operation_id, wait_kind, node_id, (epoch_us(ts) - epoch_us(started)) // 60000000 + 1 AS minute_no,
           arg_max(metric_value, ts) AS reading,
           coalesce(lag(reading) OVER (PARTITION BY operation_id, wait_kind, node_id ORDER BY minute_no), 0) AS previous
    FROM node_waits JOIN watched USING (wait_kind, cluster_tag)
    JOIN {{finite_samples}} USING (cluster_tag, node_id, metric)
    WHERE ts >= started
    GROUP BY operation_id, wait_kind, node_id, minute_no),
node_minutes AS (
    SELECT operation_id, wait_kind, minute_no, cluster_tag, started + to_minutes(minute_no) AS checked_at,
           node_count - count(*) FILTER (if(wait_kind = 'drain', reading <= 1, (reading - previous) / 60 < 0.75)),
           CASE minute_no WHEN done_minute THEN 'complete' WHEN timeout_mins THEN 'timeout' ELSE 'waiting' END
    FROM (SELECT *, unnest(range(1, timeout_mins + 1)) AS minute_no FROM node_waits)
    LEFT JOIN readings USING (operation_id, wait_kind, minute_no)
    WHERE checked_at <= (SELECT max(ts) FROM metric_samples)
    GROUP BY operation_id, wait_kind, minute_no, cluster_tag, started, node_count, done_minute, timeout_mins)
SELECT * REPLACE (minute_no::INT AS minute_no)
FROM (FROM job_minutes UNION ALL FROM node_minutes)
QUALIFY count(*) FILTER (state <> 'waiting') OVER (
    PARTITION BY operation_id, wait_kind ORDER BY minute_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
