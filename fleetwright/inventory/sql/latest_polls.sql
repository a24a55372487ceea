-- Every job as it stood at the snapshot.
SELECT *, high_water_seconds - 1741953600 AS latency,
       finished IS NULL OR finished > TIMESTAMP '2025-03-14 00:00:00' AS is_recent
FROM {{distinct_polls}}
WHERE polled_at <= TIMESTAMP '2025-03-14 12:00:00'
QUALIFY row_number() OVER (PARTITION BY cluster_tag, job_id ORDER BY polled_at DESC) = 1
