WITH sized AS (
    SELECT operation_id, cluster_tag, member_count AS current_size,
           if(target_capacity IS NULL, len(old_instance_ids), member_count) AS initial_size,
           coalesce(target_capacity, 2 * len(old_instance_ids)) AS desired_size,
           CASE WHEN target_capacity IS NULL AND coalesce(len(old_instance_ids), 0) = 0 THEN 'no_saved_list'
                WHEN node_count <> member_count THEN 'count_mismatch'
                WHEN current_size % 3 <> 0 OR initial_size % 3 <> 0 OR desired_size % 3 <> 0 THEN 'imbalanced'
                WHEN desired_size < current_size THEN 'shrink' WHEN desired_size > current_size THEN 'grow'
                ELSE 'none' END AS action
    FROM operations JOIN clusters USING (cluster_tag) JOIN {{group_balance_audit}} USING (cluster_tag)
    WHERE status = 'running' AND operation_type IN ('repave', 'scale'))
SELECT *, if(action = 'shrink', current_size - desired_size, 0) AS remove_count,
       if(action = 'grow', (desired_size - current_size) // 3, 0) AS grow_rounds
FROM sized
