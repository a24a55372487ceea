WITH newest AS (
    SELECT cluster_tag, crawl_id FROM {{usable_pages}}
    WHERE endpoint = 'balancer_health'
    QUALIFY row_number() OVER (PARTITION BY cluster_tag ORDER BY fetched_at DESC, page_id DESC) = 1)
SELECT cluster_tag, if(json_type(entry, '$.InstanceId') = 'VARCHAR', entry ->> '$.InstanceId', NULL) AS instance_id,
       if(json_type(entry, '$.State') = 'VARCHAR', entry ->> '$.State', NULL) AS member_state, crawl_id
FROM {{page_entries}} JOIN newest USING (cluster_tag, crawl_id)
WHERE endpoint = 'balancer_health' AND instance_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cluster_tag, instance_id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
