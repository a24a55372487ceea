-- Every cluster is looked at afresh at each instant at which anything can change.
WITH day AS (SELECT TIMESTAMP '2025-03-13 12:00:00' AS begins, TIMESTAMP '2025-03-14 12:00:00' AS ends),
polls AS (FROM job_polls SEMI JOIN clusters USING (cluster_tag) WHERE polled_at < (SELECT ends FROM day)),
instants AS (
    SELECT DISTINCT cluster_tag, moment
    FROM (SELECT *, unnest([begins, polled_at, finished + INTERVAL 12 HOUR]) AS moment FROM polls, day)
    WHERE begins <= moment AND moment < ends),
latest AS (
    FROM instants JOIN polls USING (cluster_tag) WHERE polled_at <= moment
    QUALIFY row_number() OVER (PARTITION BY cluster_tag, moment, job_id ORDER BY polled_at DESC) = 1),
blockers AS (
    SELECT cluster_tag, moment, min(job_id) AS job_id, arg_min(job_type, job_id) AS job_type
    FROM latest
    WHERE (finished IS NULL OR finished > moment - INTERVAL 12 HOUR)
      AND (status = 'running' AND job_type IN ('BACKUP', 'RESTORE', 'SCHEMA CHANGE', 'ROW LEVEL TTL')
           OR status = 'paused' AND job_type = 'CHANGEFEED')
    GROUP BY cluster_tag, moment),
turns AS (
    FROM instants LEFT JOIN blockers USING (cluster_tag, moment)
    QUALIFY (job_id IS NULL) IS DISTINCT FROM lag(job_id IS NULL) OVER (PARTITION BY cluster_tag ORDER BY moment))
SELECT cluster_tag, moment AS opens_at, coalesce(lead(moment) OVER later, ends) AS closes_at,
       (epoch_us(closes_at) - epoch_us(moment)) // 1000000 AS open_seconds,
       lead(job_id) OVER later AS closed_by_job_id, lead(job_type) OVER later AS closed_by_type
FROM turns, day
WINDOW later AS (PARTITION BY cluster_tag ORDER BY moment)
QUALIFY job_id IS NULL
