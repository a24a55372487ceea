WITH counted AS (
    SELECT cluster_tag,
           count(*) FILTER (availability_zone = stem || 'a') AS zone_a,
           count(*) FILTER (availability_zone = stem || 'b') AS zone_b,
           count(*) FILTER (availability_zone = stem || 'c') AS zone_c,
           count(*) FILTER (availability_zone NOT IN (stem || 'a', stem || 'b', stem || 'c')) AS other_zones
    FROM (SELECT cluster_tag, if(region = 'us-west-2', region, 'eu-west-1') AS stem FROM clusters)
    LEFT JOIN {{live_instances}} USING (cluster_tag)
    GROUP BY cluster_tag)
SELECT cluster_tag, if(zone_a = zone_b AND zone_b = zone_c, 'pass', 'fail') AS check_result,
       zone_a, zone_b, zone_c, other_zones
FROM counted
