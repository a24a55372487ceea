WITH secrets AS (
    SELECT account_name, region, page_id, place, entry ->> 'ARN' AS arn,
           list_transform(json_extract(entry, '$.Tags[*]'),
                          lambda t: [t ->> 'Key', if(json_type(t, '$.Value') = 'VARCHAR', t ->> '$.Value', NULL)])
                              AS tags
    FROM {{page_entries}}
    WHERE endpoint = 'secrets' AND json_type(entry, '$.ARN') = 'VARCHAR'
      AND NOT starts_with(coalesce(entry ->> 'Description', ''), 'DEPRECATED')),
matches AS (
    SELECT bucket_name, object_key, role_name, r.region, count(DISTINCT arn) AS match_count,
           first(arn ORDER BY page_id, place) AS first_arn
    FROM (FROM {{role_lines}} WHERE is_service AND role_type = 'readonly') r
    LEFT JOIN secrets s
        ON s.account_name = r.account_name AND s.region = r.region
       AND list_has_all(s.tags, [['db_cluster_name', object_key || '-db'], ['cred-type', 'client-public-cert'],
                                 ['environment', deployment_env], ['client', role_name]])
    GROUP BY ALL)
SELECT bucket_name, object_key, role_name, match_count, left(first_arn, -7) AS secret_name,
       'https://' || region || '.console.example/secret?name=' || secret_name || '&region=' || region
           AS certificate_path
FROM matches
