WITH ranked AS (
    SELECT cluster_tag, job_id, status, latency,
           CASE WHEN status IN ('succeeded', 'canceled') THEN 1
                WHEN status = 'running' AND latency > -1800 THEN 2
                WHEN status = 'running' AND is_initial_scan_only AND latency <= -1800 THEN 3
                WHEN status = 'running' AND latency <= -1800 THEN 4
                WHEN status = 'running' AND NOT is_initial_scan_only AND latency IS NULL THEN 5
                WHEN status = 'paused' AND latency < -300 THEN 6
                WHEN status = 'failed' AND finished >= TIMESTAMP '2025-03-17 12:00:00.5' THEN 7
                WHEN status = 'running' AND contains(running_status, 'retryable error') THEN 8
                ELSE 9 END AS rung
    FROM {{current_changefeeds}})
SELECT *, CASE WHEN rung <= 2 THEN 'PASS' WHEN rung = 3 THEN 'WARN' WHEN rung <= 8 THEN 'FAIL' ELSE 'ELSE' END
       AS verdict
FROM ranked
