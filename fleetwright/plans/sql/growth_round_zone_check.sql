WITH members AS (
    SELECT operation_id, cluster_tag, instance_id, availability_zone, launch_time,
           coalesce(launch_time >= created_at, false) AS is_added
    FROM operations SEMI JOIN clusters USING (cluster_tag) JOIN instances USING (cluster_tag)
    WHERE status = 'running' AND operation_type IN ('repave', 'scale') AND lifecycle_state IS NOT NULL
), dealt AS (
    SELECT *, if(is_added, (row_number() OVER (
        PARTITION BY operation_id, is_added ORDER BY launch_time, instance_id) + 2) // 3, 0) AS round_no
    FROM members
), rounds AS (
    SELECT operation_id, round_no, cluster_tag, list(instance_id ORDER BY launch_time, instance_id) AS added_ids
    FROM dealt WHERE is_added GROUP BY ALL
), zones AS (
    SELECT rounds.*, availability_zone, count(*) AS held
    FROM rounds JOIN dealt ON dealt.operation_id = rounds.operation_id AND dealt.round_no <= rounds.round_no
    GROUP BY ALL
), judged AS (
    SELECT operation_id, round_no, cluster_tag, added_ids, sum(held)::BIGINT AS group_size, count(*) AS zone_count,
           count(*) = 3 AND min(held) = max(held) AS zones_balanced
    FROM zones GROUP BY ALL
)
SELECT *, round_no IS NOT DISTINCT FROM min(round_no) FILTER (NOT zones_balanced) OVER (PARTITION BY operation_id)
              AS stops_growth
FROM judged
