SELECT cluster_tag, instance_id, volume_no, v.volume_id, v.volume_type, v.size_gib, v.iops, v.throughput,
       first_value(v.size_gib) OVER in_order AS expected_size_gib, first_value(v.iops) OVER in_order AS expected_iops,
       first_value(v.throughput) OVER in_order AS expected_throughput
FROM (SELECT *, unnest(volumes) AS v, generate_subscripts(volumes, 1)::INT AS volume_no FROM {{group_members}})
WHERE cluster_tag IS NOT NULL AND v.volume_type IN ('gp2', 'io1', 'io2', 'st1', 'sc1') AND v.size_gib <> 8
WINDOW in_order AS (PARTITION BY cluster_tag ORDER BY instance_id, volume_no)
QUALIFY v.size_gib <> expected_size_gib OR v.iops IS DISTINCT FROM expected_iops
     OR v.throughput IS DISTINCT FROM expected_throughput
