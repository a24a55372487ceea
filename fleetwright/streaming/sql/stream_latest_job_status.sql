SELECT cluster_tag, job_id, polled_at, job_type, status, running_status, finished, coordinator_id
FROM job_polls
QUALIFY row_number() OVER (PARTITION BY cluster_tag, job_id ORDER BY polled_at DESC) = 1
