SELECT cluster_tag, rebalance_rate, recovery_rate, sign(rebalance_number - recovery_number)::INT AS comparison,
       CASE WHEN rebalance_rate IS NULL OR recovery_rate IS NULL THEN 'missing_setting'
            WHEN rebalance_rate <> recovery_rate THEN 'alert' WHEN rebalance_number IS NULL THEN 'bad_value'
            ELSE 'set' END AS action,
       CASE WHEN action = 'set' THEN rebalance_number // 2 || ' MiB' END AS new_rate
FROM {{snapshot_rates}}
