WITH ages AS (
    SELECT cluster_tag, (1741953600 - (floor(p.ts_nanos)::HUGEINT + 500000000) // 1000000000)::BIGINT AS age
    FROM clusters, unnest(protected_ts) AS u(p)),
totals AS (SELECT cluster_tag, count(*) FILTER (age > 90000) AS stale, max(age) AS oldest FROM ages GROUP BY ALL)
SELECT cluster_tag,
       CASE WHEN protected_ts IS NULL THEN 'error' WHEN stale > 0 THEN 'fail' ELSE 'pass' END AS check_result,
       CASE WHEN protected_ts IS NOT NULL THEN coalesce(stale, 0) END AS stale_count, oldest AS oldest_age_seconds
FROM clusters LEFT JOIN totals USING (cluster_tag)
