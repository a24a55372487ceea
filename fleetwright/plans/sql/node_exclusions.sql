-- Nodes with their zone, and whether a valid exclusion entry lists their id or that zone.
WITH valid AS (SELECT cluster_tag, e FROM clusters, unnest(exclusion_config) AS u(e) WHERE e.is_valid),
zoned AS (SELECT *, split_part(split_part(locality, 'az=', 2), ',', 1) AS availability_zone FROM nodes)
SELECT *, EXISTS (FROM valid v WHERE v.cluster_tag = n.cluster_tag AND list_contains(e.node_ids, n.node_id)) AS by_id,
       EXISTS (FROM valid v WHERE v.cluster_tag = n.cluster_tag AND list_contains(e.azs, n.availability_zone))
           AS by_zone
FROM zoned n
