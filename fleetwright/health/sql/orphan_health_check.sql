WITH live AS {{live_instances}},
orphans AS (
    FROM live i ANTI JOIN nodes n ON n.cluster_tag = i.cluster_tag AND split_part(n.address, ':', 1) = i.private_ip),
counted AS (
    SELECT cluster_tag, (SELECT count(*) FROM live i WHERE i.cluster_tag = c.cluster_tag) AS live_count,
           (SELECT count(*) FROM nodes n WHERE n.cluster_tag = c.cluster_tag) AS node_count,
           coalesce((SELECT list(instance_id ORDER BY instance_id) FROM orphans o
                     WHERE o.cluster_tag = c.cluster_tag), []) AS orphan_ids
    FROM clusters c)
SELECT cluster_tag,
       CASE WHEN node_count = 0 THEN 'error'
            WHEN live_count <> node_count OR len(orphan_ids) > 0 THEN 'fail' ELSE 'pass' END AS check_result,
       live_count, node_count, orphan_ids
FROM counted
