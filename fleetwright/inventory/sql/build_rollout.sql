SELECT cluster_tag, build_tag, count(*) AS node_count, min(started_at) AS running_since,
       setting_value AS cluster_version,
       1000000 * try_cast(regexp_extract(setting_value, '^(\d+)\.(\d+)', 1) AS BIGINT)
           + try_cast(regexp_extract(setting_value, '^(\d+)\.(\d+)', 2) AS BIGINT)
       >= 1000000 * try_cast(regexp_extract(build_tag[2:], '^(\d+)\.(\d+)', 1) AS BIGINT)
           + try_cast(regexp_extract(build_tag[2:], '^(\d+)\.(\d+)', 2) AS BIGINT) AS is_finalized
FROM nodes JOIN clusters USING (cluster_tag)
LEFT JOIN (FROM {{first_settings}} WHERE variable = 'version') USING (cluster_tag)
GROUP BY cluster_tag, build_tag, setting_value
