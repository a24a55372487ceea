WITH tags AS (SELECT instance_id, unnest(tags, recursive := true) FROM instances),
chosen AS (
    SELECT cluster_tag, instance_id FROM clusters JOIN tags ON tag_key = 'db_cluster_name' AND tag_value = cluster_tag
    INTERSECT
    SELECT cluster_tag, instance_id FROM clusters JOIN tags ON tag_key = 'environment' AND tag_value = deployment_env),
in_use AS (FROM chosen ANTI JOIN (FROM tags WHERE tag_key = 'note' AND tag_value = 'DEPRECATED') USING (instance_id)),
own AS (SELECT cluster_tag, instance_id FROM instances SEMI JOIN clusters USING (cluster_tag))
SELECT cluster_tag, instance_id,
       CASE WHEN own.instance_id IS NULL THEN 'foreign' WHEN in_use.instance_id IS NULL THEN 'missed'
            ELSE 'selected' END AS finding
FROM own FULL JOIN in_use USING (cluster_tag, instance_id)
