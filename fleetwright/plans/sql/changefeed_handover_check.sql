WITH before AS (
    SELECT operation_id, cluster_tag, resume_from, job_id, job_type, finished, p.status, coordinator_id
    FROM operations JOIN clusters USING (cluster_tag) JOIN job_polls p USING (cluster_tag)
    WHERE len(old_instance_ids) > 0 AND polled_at < resume_from
    QUALIFY row_number() OVER (PARTITION BY operation_id, job_id ORDER BY polled_at DESC) = 1
), looks AS (
    SELECT operation_id, job_id, cluster_tag, b.coordinator_id AS coordinator_before,
           p.coordinator_id AS coordinator_after, retries
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS retries FROM before) b JOIN job_polls p USING (cluster_tag, job_id)
    WHERE b.job_type = 'CHANGEFEED' AND b.finished IS NULL AND b.status NOT IN ('failed', 'canceled')
      AND polled_at <= resume_from + retries * INTERVAL 10 SECOND
    QUALIFY row_number() OVER (PARTITION BY operation_id, job_id, retries ORDER BY polled_at DESC) = 1
), old_nodes AS (
    SELECT DISTINCT cluster_tag, node_id AS coordinator_after, true AS is_old
    FROM nodes JOIN instances USING (cluster_tag) JOIN clusters USING (cluster_tag)
    WHERE split_part(address, ':', 1) = private_ip AND list_contains(old_instance_ids, instance_id)
)
SELECT looks.*, if(is_old, 'stuck', 'clear') AS outcome
FROM looks LEFT JOIN old_nodes USING (cluster_tag, coordinator_after)
WHERE is_old IS NULL OR retries = 3
QUALIFY retries = min(retries) OVER (PARTITION BY operation_id, job_id)
