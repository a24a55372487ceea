SELECT operation_id, job_id, saved_at, status, running_status,
       high_water_seconds - (epoch_us(saved_at) + 500000) // 1000000 AS latency,
       finished_seconds - (epoch_us(saved_at) + 500000) // 1000000 AS finished_ago_seconds, is_initial_scan_only
FROM {{changefeed_saves}}
QUALIFY save_no = max(save_no) OVER (PARTITION BY operation_id, job_id)
