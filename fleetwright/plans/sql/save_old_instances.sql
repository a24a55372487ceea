SELECT cluster_tag,
       CASE WHEN is_replaced THEN coalesce((SELECT list(instance_id ORDER BY instance_id) FROM {{group_members}} m
                                            WHERE m.cluster_tag = c.cluster_tag), [])
            ELSE old_instance_ids END AS instance_ids,
       CASE WHEN NOT is_replaced THEN 'kept' WHEN old_instance_ids IS NULL THEN 'inserted' ELSE 'replaced' END
           AS change_kind
FROM (SELECT *, cluster_tag IN (SELECT cluster_tag FROM operations
                                WHERE operation_type = 'repave' AND status = 'running') AS is_replaced
      FROM clusters) c
WHERE is_replaced OR old_instance_ids IS NOT NULL
