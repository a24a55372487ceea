WITH tag AS (SELECT instance_id, t.tag_key, t.tag_value FROM instances, unnest(tags) AS u(t)),
managed AS (SELECT DISTINCT instance_id FROM tag WHERE tag_key = 'db_cluster_name'),
prod_in_use AS (
    FROM managed
    INTERSECT SELECT instance_id FROM tag WHERE tag_key = 'environment' AND tag_value = 'prod'
    EXCEPT SELECT instance_id FROM tag WHERE tag_key = 'note' AND tag_value = 'DEPRECATED'),
staging_others AS (
    SELECT instance_id FROM tag WHERE tag_key = 'environment' AND tag_value = 'staging'
    EXCEPT SELECT instance_id FROM tag WHERE tag_key = 'team' AND tag_value IN ('basket', 'beacon'))
SELECT filter_set, instance_id, cluster_tag, instance_state
FROM (SELECT 'managed' AS filter_set, * FROM managed
      UNION ALL SELECT 'prod_in_use', * FROM prod_in_use
      UNION ALL SELECT 'staging_others', * FROM staging_others)
JOIN instances USING (instance_id)
