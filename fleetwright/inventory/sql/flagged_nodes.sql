-- Nodes with their ip, and whether they run on a machine saved for retirement.
SELECT n.*, split_part(n.address, ':', 1) AS ip,
       EXISTS (SELECT 1 FROM instances i JOIN clusters c USING (cluster_tag)
               WHERE i.cluster_tag = n.cluster_tag AND i.private_ip = split_part(n.address, ':', 1)
                 AND list_contains(c.old_instance_ids, i.instance_id)) AS is_old
FROM nodes n
