WITH steps AS (
    SELECT operation_id, floor((epoch_us(ts) - epoch_us(cpu_check_at)) / 10000000) AS step, avg(metric_value) AS mean
    FROM operations JOIN {{cpu_samples}} USING (cluster_tag)
    GROUP BY operation_id, step),
loads AS (
    SELECT operation_id, min(mean) FILTER (step BETWEEN -30 AND -1) AS load_first,
           min(mean) FILTER (step BETWEEN 0 AND 29) AS load_second
    FROM steps GROUP BY operation_id)
SELECT operation_id, cluster_tag, load_first, load_second,
       CASE WHEN load_first IS NULL OR load_first <= 0.5 THEN 'none'
            WHEN rebalance_number IS NULL OR recovery_rate IS NULL THEN 'error'
            WHEN rebalance_number <= 8 THEN 'alert_floor' WHEN rebalance_rate <> recovery_rate THEN 'alert_mismatch'
            WHEN load_second > 0.5 THEN 'reduce_and_alert' ELSE 'reduce' END AS action,
       CASE WHEN action IN ('reduce', 'reduce_and_alert') THEN rebalance_number // 2 || ' MiB' END AS new_rate
FROM operations JOIN {{snapshot_rates}} USING (cluster_tag) LEFT JOIN loads USING (operation_id)
WHERE cpu_check_at IS NOT NULL
