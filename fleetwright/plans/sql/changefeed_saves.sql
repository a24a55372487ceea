-- What each running operation saves at its creation (save 1) and at the snapshot (save 2).
WITH saves AS (
    SELECT operation_id, cluster_tag, unnest([1, 2]) AS save_no,
           unnest([created_at, TIMESTAMP '2025-03-14 12:00:00']) AS saved_at
    FROM operations WHERE status = 'running'),
seen AS (
    FROM saves JOIN {{distinct_polls}} USING (cluster_tag)
    WHERE polled_at <= saved_at
    QUALIFY row_number() OVER (PARTITION BY operation_id, save_no, job_id ORDER BY polled_at DESC) = 1)
FROM seen
WHERE job_type = 'CHANGEFEED' AND status NOT IN ('failed', 'canceled')
  AND (finished IS NULL OR finished > saved_at - INTERVAL 12 HOUR)
