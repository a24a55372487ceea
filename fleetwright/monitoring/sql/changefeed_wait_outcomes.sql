WITH waits AS (
    SELECT operation_id, cluster_tag, unnest(['pause', 'resume']) AS wait_kind,
           unnest([pause_from, resume_from]) AS asked_at
    FROM operations),
last_known AS (
    FROM waits JOIN job_polls USING (cluster_tag) WHERE polled_at < asked_at
    QUALIFY row_number() OVER (PARTITION BY operation_id, wait_kind, job_id ORDER BY polled_at DESC) = 1),
endings AS (
    SELECT operation_id, wait_kind, job_id, status AS end_status, polled_at AS ended_at
    FROM waits JOIN job_polls USING (cluster_tag)
    WHERE polled_at BETWEEN asked_at AND asked_at + INTERVAL 300 SECOND
      AND if(wait_kind = 'pause', status NOT IN ('running', 'pause-requested'),
          status IN ('running', 'failed', 'canceled'))
    QUALIFY row_number() OVER (PARTITION BY operation_id, wait_kind, job_id ORDER BY polled_at) = 1)
SELECT operation_id, wait_kind, job_id,
       CASE WHEN end_status IS NULL THEN 'timeout' WHEN wait_kind = 'resume' AND end_status <> 'running' THEN 'error'
            ELSE 'done' END AS outcome,
       end_status, ended_at
FROM last_known LEFT JOIN endings USING (operation_id, wait_kind, job_id)
WHERE job_type = 'CHANGEFEED' AND finished IS NULL AND status NOT IN ('failed', 'canceled')
