-- Each node's machine: the least instance id of its cluster at its address.
SELECT n.cluster_tag, n.node_id, i.instance_id, i.instance_type
FROM nodes n
LEFT JOIN instances i ON i.cluster_tag = n.cluster_tag AND i.private_ip = split_part(n.address, ':', 1)
QUALIFY row_number() OVER (PARTITION BY n.cluster_tag, n.node_id ORDER BY i.instance_id) = 1
