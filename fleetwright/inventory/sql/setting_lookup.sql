SELECT cluster_tag, variable, setting_value,
       CASE WHEN regexp_full_match(split_part(setting_value, ' ', 1), '[0-9]{1,18}')
            THEN split_part(setting_value, ' ', 1)::BIGINT END AS setting_number,
       CASE WHEN regexp_full_match(setting_value, '[0-9]{1,18}(\.[0-9]{1,6})? ([KMGT]i)?B')
            THEN try_cast(floor(split_part(setting_value, ' ', 1)::DECIMAL(24, 6)
                 * (1024 ** (strpos('BKMGT', split_part(setting_value, ' ', 2)[1]) - 1))::DECIMAL(13, 0)) AS BIGINT)
       END AS setting_bytes,
       setting_value IS NULL AS is_missing
FROM (SELECT cluster_tag, unnest(['kv.snapshot_rebalance.max_rate', 'kv.snapshot_recovery.max_rate']) AS variable
      FROM clusters)
LEFT JOIN {{first_settings}} USING (cluster_tag, variable)
