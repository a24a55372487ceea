SELECT cluster_tag, job_id, verdict, status, j.latency, is_initial_scan_only,
       finished_seconds - 1741953600 AS finished_ago_seconds, running_status, error
FROM {{changefeed_job_verdicts}} JOIN {{current_changefeeds}} j USING (cluster_tag, job_id, status)
WHERE verdict <> 'PASS'
