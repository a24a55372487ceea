WITH earlier AS (
    SELECT group_name,
           list_distinct(list_transform(json_extract(entry, '$.Instances[*].InstanceId'),
                                        lambda id: CASE WHEN json_type(id) = 'VARCHAR' THEN id ->> '$' END)) AS ids
    FROM {{group_entries}}
    QUALIFY row_number() OVER (PARTITION BY group_name ORDER BY fetched_at, page_id, place) = 1)
SELECT c.cluster_tag, len(any_value(ids)) AS count_before, count(m.instance_id) AS count_now,
       coalesce(list(m.instance_id ORDER BY m.instance_id)
                FILTER (m.lifecycle_state = 'InService' AND NOT list_contains(ids, m.instance_id)), [])
           AS new_in_service_ids,
       count_now <> count_before AND count_now - count_before = len(new_in_service_ids) AS ready
FROM clusters c
JOIN earlier USING (group_name)
LEFT JOIN {{group_members}} m ON m.cluster_tag = c.cluster_tag
GROUP BY c.cluster_tag
