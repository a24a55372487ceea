WITH jobs AS (SELECT cluster_tag, job_type, status FROM {{latest_polls}} WHERE is_recent),
running AS (FROM jobs WHERE status = 'running'),
gates AS (
    SELECT cluster_tag,
           cluster_tag IN (SELECT cluster_tag FROM running WHERE job_type = 'BACKUP') AS backup_running,
           cluster_tag IN (SELECT cluster_tag FROM running WHERE job_type = 'RESTORE') AS restore_running,
           cluster_tag IN (SELECT cluster_tag FROM running WHERE job_type = 'SCHEMA CHANGE') AS schema_change_running,
           cluster_tag IN (SELECT cluster_tag FROM running WHERE job_type = 'ROW LEVEL TTL') AS ttl_running,
           EXISTS (FROM instances i WHERE i.cluster_tag = c.cluster_tag AND lifecycle_state <> 'InService')
               AS not_in_service,
           cluster_tag IN (SELECT cluster_tag FROM jobs WHERE job_type = 'CHANGEFEED' AND status = 'paused')
               AS changefeed_paused,
           cluster_tag IN {{unhealthy_clusters}} AS unhealthy_ranges
    FROM clusters c)
SELECT *, CASE WHEN backup_running THEN 'backup_running' WHEN restore_running THEN 'restore_running'
               WHEN schema_change_running THEN 'schema_change_running' WHEN ttl_running THEN 'ttl_running'
               WHEN not_in_service THEN 'not_in_service' WHEN changefeed_paused THEN 'changefeed_paused'
               WHEN unhealthy_ranges THEN 'unhealthy_ranges' END AS first_failed_gate,
       first_failed_gate IS NULL AS passed
FROM gates
