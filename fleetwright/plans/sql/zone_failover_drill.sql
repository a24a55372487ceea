WITH rounds AS (
    SELECT cluster_tag, unnest([1, 2, 3, 4]) AS round_no,
           unnest(['us-west-2a', 'us-west-2b', 'us-west-2c', NULL]) AS excluded_zone,
           coalesce(len(list_filter(exclusion_config, lambda entry: entry.is_valid)) > 0, false) AS can_exclude
    FROM clusters WHERE region = 'us-west-2'
), published AS (
    SELECT rounds.*, node_id, availability_zone = excluded_zone AS in_zone,
           NOT by_id AND NOT coalesce(can_exclude AND in_zone, false) AS serves
    FROM rounds LEFT JOIN (
        FROM {{node_exclusions}} SEMI JOIN {{node_discovery}} USING (cluster_tag, node_id)) USING (cluster_tag)
)
SELECT cluster_tag, round_no, excluded_zone, count(node_id) AS published_count,
       coalesce(list(node_id ORDER BY node_id) FILTER (serves), []) AS serving_node_ids,
       count(*) FILTER (serves AND in_zone) AS exposed_count,
       CASE WHEN published_count = 0 THEN 'no_nodes' WHEN len(serving_node_ids) = 0 THEN 'stranded'
            WHEN exposed_count > 0 THEN 'exposed' ELSE 'ok' END AS outcome
FROM published GROUP BY cluster_tag, round_no, excluded_zone
