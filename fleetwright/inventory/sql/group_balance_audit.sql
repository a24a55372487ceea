WITH members AS {{group_members}},
zones AS (SELECT cluster_tag, availability_zone, count(*) AS size FROM members GROUP BY ALL),
counted AS (
    SELECT cluster_tag,
           (SELECT count(*) FROM members m WHERE m.cluster_tag = c.cluster_tag) AS member_count,
           (SELECT count(*) FROM nodes n WHERE n.cluster_tag = c.cluster_tag) AS node_count,
           (SELECT count(*) FROM zones z WHERE z.cluster_tag = c.cluster_tag) AS zone_count,
           (SELECT count(DISTINCT size) FROM zones z WHERE z.cluster_tag = c.cluster_tag) AS sizes,
           (SELECT list(instance_id ORDER BY instance_id) FROM members m
            WHERE m.cluster_tag = c.cluster_tag AND lifecycle_state <> 'InService') AS idle
    FROM clusters c)
SELECT cluster_tag, member_count, node_count, zone_count, zone_count = 3 AND sizes = 1 AS zones_balanced,
       member_count = node_count AS counts_match, member_count % 3 = 0 AS multiple_of_three,
       coalesce(idle, []) AS not_in_service_ids
FROM counted
