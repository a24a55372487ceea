WITH volumes AS (
    SELECT cluster_tag, instance_id, v, first_value(v) OVER in_order AS base
    FROM (SELECT *, unnest(volumes) AS v, generate_subscripts(volumes, 1) AS place FROM {{group_members}})
    WHERE v.volume_type IN ('gp2', 'io1', 'io2', 'st1', 'sc1') AND v.size_gib <> 8
    WINDOW in_order AS (PARTITION BY cluster_tag ORDER BY instance_id, place)),
compared AS (
    SELECT *, v.size_gib <> base.size_gib OR v.iops IS DISTINCT FROM base.iops
              OR v.throughput IS DISTINCT FROM base.throughput AS differs
    FROM volumes)
SELECT cluster_tag, if(bool_or(differs), 'fail', 'pass') AS check_result, count(*) AS volume_count,
       min(instance_id) AS reference_instance_id, count(*) FILTER (differs) AS mismatch_count,
       coalesce(list(DISTINCT instance_id ORDER BY instance_id) FILTER (differs), []) AS mismatched_instance_ids
FROM compared JOIN clusters USING (cluster_tag)
GROUP BY cluster_tag
