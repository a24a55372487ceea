WITH polls AS (
    SELECT *, polled_seconds - high_water_seconds AS lag_seconds,
           coalesce(status = 'running' AND lag_seconds >= 1800, false) AS behind
    FROM {{distinct_polls}} WHERE job_type = 'CHANGEFEED'),
islands AS (
    SELECT *, lead(polled_at) OVER history AS next_at, lead(status) OVER history AS next_status,
           row_number() OVER history - row_number() OVER (PARTITION BY cluster_tag, job_id, behind ORDER BY polled_at)
               AS island
    FROM polls WINDOW history AS (PARTITION BY cluster_tag, job_id ORDER BY polled_at))
SELECT cluster_tag, job_id, min(polled_at) AS began_at, max(polled_at) AS last_seen_at, count(*) AS poll_count,
       max(lag_seconds) AS max_lag_seconds, last(next_at ORDER BY polled_at) AS ended_at,
       last(next_status ORDER BY polled_at) AS end_status
FROM islands
WHERE behind
GROUP BY cluster_tag, job_id, island
