SELECT operation_id, job_id, cluster_tag, saved.status AS saved_status, present.status AS current_status,
       CASE WHEN present.status = 'paused' AND saved.status = 'running' THEN 'paused'
            WHEN present.status = 'failed' THEN 'failed' WHEN present.status = 'canceled' THEN 'unexpected' END AS drift
FROM {{changefeed_saves}} saved JOIN {{current_changefeeds}} present USING (cluster_tag, job_id)
WHERE save_no = 1 AND drift IS NOT NULL
