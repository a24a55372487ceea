SELECT cluster_tag, if(json_type(entry, '$.node_id') LIKE '%INT', try_cast(entry ->> '$.node_id' AS BIGINT), NULL)
       AS node_id,
       split_part(if(json_type(entry, '$.address.address_field') = 'VARCHAR', entry ->> '$.address.address_field',
           NULL), ':', 1)
           AS ip_address,
       if(json_type(entry, '$.ServerVersion.major') LIKE '%INT', try_cast(entry ->> '$.ServerVersion.major' AS INT),
           NULL)
           AS major_version,
       if(json_type(entry, '$.ServerVersion.minor') LIKE '%INT', try_cast(entry ->> '$.ServerVersion.minor' AS INT),
           NULL)
           AS minor_version,
       make_timestamp(if(json_type(entry, '$.started_at') LIKE '%INT', try_cast(entry ->> '$.started_at' AS BIGINT),
           NULL) // 1000)
           AS started_at,
       if(json_type(entry, '$.metrics."sql.conns"') LIKE '%INT', try_cast(entry ->> '$.metrics."sql.conns"' AS BIGINT),
           NULL)
           AS sql_conns
FROM {{page_entries}}
WHERE endpoint = 'nodes' AND cluster_tag IS NOT NULL AND node_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cluster_tag, node_id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
