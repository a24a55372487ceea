-- Polls without repeats, with their instants rounded to whole seconds.
SELECT DISTINCT *,
       ((floor(high_water_timestamp)::HUGEINT + 500000000) // 1000000000)::BIGINT AS high_water_seconds,
       (epoch_us(finished) + 500000) // 1000000 AS finished_seconds,
       (epoch_us(polled_at) + 500000) // 1000000 AS polled_seconds,
       coalesce(contains(description, 'initial_scan = ''only'''), false) AS is_initial_scan_only
FROM job_polls
