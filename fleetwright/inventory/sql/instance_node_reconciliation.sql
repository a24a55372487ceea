SELECT coalesce(i.cluster_tag, n.cluster_tag) AS cluster_tag, i.instance_id, n.node_id,
       coalesce(split_part(n.address, ':', 1), i.private_ip) AS ip_address,
       CASE WHEN n.node_id IS NULL THEN 'orphan_instance'
            WHEN i.instance_id IS NULL THEN 'node_without_instance' ELSE 'matched' END AS pairing,
       coalesce(list_contains(c.old_instance_ids, i.instance_id), false) AS is_old
FROM (FROM {{live_instances}} WHERE cluster_tag IS NOT NULL) i
FULL JOIN nodes n ON n.cluster_tag = i.cluster_tag AND split_part(n.address, ':', 1) = i.private_ip
LEFT JOIN clusters c ON c.cluster_tag = i.cluster_tag
