WITH listed AS MATERIALIZED (
    SELECT cluster_tag, g.* FROM {{ingest_scaling_groups}} g JOIN clusters USING (account_name, region, group_name)),
members AS (
    FROM listed WHERE instance_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cluster_tag, instance_id ORDER BY member_no) = 1),
landed_nodes AS MATERIALIZED {{ingest_nodes}},
held AS MATERIALIZED {{ingest_balancer_health}},
counted AS (
    SELECT *, (SELECT count(*) FROM members m WHERE m.cluster_tag = c.cluster_tag) AS current_size,
           (SELECT count(*) FROM landed_nodes n WHERE n.cluster_tag = c.cluster_tag) AS node_count,
           coalesce(target_capacity, 2 * len(old_instance_ids)) AS desired_size
    FROM operations JOIN clusters c USING (cluster_tag)
    WHERE status = 'running' AND operation_type IN ('repave', 'scale')),
sized AS (
    SELECT *, CASE WHEN cluster_tag NOT IN (SELECT cluster_tag FROM listed) THEN 'no_group'
                   WHEN target_capacity IS NULL AND coalesce(len(old_instance_ids), 0) = 0 THEN 'no_saved_list'
                   WHEN node_count <> current_size THEN 'count_mismatch'
                   WHEN current_size % 3 <> 0 OR desired_size % 3 <> 0 THEN 'imbalanced'
                   WHEN desired_size < current_size THEN 'shrink' WHEN desired_size > current_size THEN 'grow'
                   ELSE 'none' END AS action
    FROM counted),
ranked AS (
    SELECT operation_id, instance_id, availability_zone, (current_size - target_capacity) // 3 AS quota,
           row_number() OVER (PARTITION BY operation_id, availability_zone
                              ORDER BY if(lifecycle_state = 'InService', launch_time, NULL) NULLS LAST, instance_id)
               AS zone_rank
    FROM sized s JOIN members USING (cluster_tag)
    WHERE action = 'shrink' AND availability_zone IN (s.region || 'a', s.region || 'b', s.region || 'c')),
planned AS (
    SELECT operation_id, cluster_tag, deployment_env,
           if(action <> 'shrink' AND target_capacity IS NOT NULL, [], coalesce(chosen, old_instance_ids)) AS planned_ids
    FROM sized LEFT JOIN (SELECT operation_id, list(instance_id ORDER BY availability_zone, zone_rank) AS chosen
                          FROM ranked WHERE zone_rank <= quota GROUP BY ALL) USING (operation_id)
    WHERE action IN ('shrink', 'grow', 'none')),
additions AS (
    SELECT operation_id, count(*) + (SELECT count(*) FROM held h WHERE h.cluster_tag = p.cluster_tag) AS changes
    FROM planned p JOIN members USING (cluster_tag) ANTI JOIN held USING (cluster_tag, instance_id)
    WHERE deployment_env <> 'staging' AND list_contains(planned_ids, instance_id) IS NOT TRUE
      AND p.cluster_tag IN (SELECT cluster_tag FROM {{usable_pages}} WHERE endpoint = 'balancer_health')
    GROUP BY operation_id, p.cluster_tag),
unhealthy AS (
    SELECT cluster_tag FROM {{ingest_store_metrics}} GROUP BY ALL
    HAVING sum(coalesce(overreplicated, 0) + coalesce(unavailable, 0) + coalesce(underreplicated, 0)) > 0),
machines AS (
    SELECT operation_id, count(node_id) > 0 AS has_node, s.cluster_tag IN (FROM unhealthy) AS is_blocked,
           list(coalesce(major_version::VARCHAR, '')) FILTER (node_id IS NOT NULL) AS versions
    FROM (SELECT *, unnest(list_distinct(planned_ids)) AS instance_id FROM planned) s
    JOIN {{ingest_instances}} USING (instance_id)
    LEFT JOIN landed_nodes n ON n.cluster_tag = s.cluster_tag AND ip_address = private_ip
    GROUP BY operation_id, s.cluster_tag, instance_id),
steps AS (
    -- Detach and stop need nothing, drain a node, terminate healthy ranges, and decommission both.
    SELECT operation_id, len(list_distinct(flatten(list(versions)))) AS requests,
           sum(2 + has_node::INT + if(is_blocked, 0, 1 + has_node::INT))::BIGINT AS ready,
           sum(if(is_blocked, 1 + has_node::INT, 0))::BIGINT AS blocked
    FROM machines GROUP BY operation_id),
figures AS (
    SELECT operation_id, planned_ids, coalesce(changes, 0) AS balancer_changes,
           coalesce(requests, 0) AS decommission_requests, coalesce(ready, 0) AS retire_steps_ready,
           coalesce(blocked, 0) AS retire_steps_blocked
    FROM planned LEFT JOIN additions USING (operation_id) LEFT JOIN steps USING (operation_id))
SELECT operation_id, cluster_tag, current_size, action,
       if(action = 'grow', (desired_size - current_size) // 3, 0) AS grow_rounds, figures.* EXCLUDE (operation_id)
FROM sized LEFT JOIN figures USING (operation_id)
