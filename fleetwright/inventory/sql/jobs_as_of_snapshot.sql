SELECT cluster_tag, job_id, polled_at, job_type, status, coordinator_id, latency,
       finished_seconds - 1741953600 AS finished_ago_seconds, is_initial_scan_only
FROM {{latest_polls}}
WHERE job_type IS NULL
   OR (is_recent AND job_type NOT IN ('AUTO CREATE STATS', 'AUTO SCHEMA TELEMETRY',
                                      'AUTO SPAN CONFIG RECONCILIATION', 'AUTO SQL STATS COMPACTION'))
