-- Unlike the verdicts on single jobs, this check does not round a failed job's end.
WITH verdicts AS (
    SELECT cluster_tag, job_id,
           if(status = 'failed' AND finished > TIMESTAMP '2025-03-17 12:00:00', 'FAIL', verdict) AS verdict
    FROM {{changefeed_job_verdicts}} JOIN {{current_changefeeds}} USING (cluster_tag, job_id, status))
SELECT cluster_tag, if(bool_or(verdict = 'FAIL'), 'fail', 'pass') AS check_result, count(*) AS job_count,
       count(*) FILTER (verdict = 'WARN') AS warn_count,
       coalesce(list(job_id ORDER BY job_id) FILTER (verdict = 'FAIL'), []) AS failed_job_ids
FROM clusters JOIN verdicts USING (cluster_tag)
GROUP BY cluster_tag
UNION ALL
SELECT cluster_tag, 'error', 0, 0, [] FROM clusters ANTI JOIN {{latest_polls}} USING (cluster_tag)
