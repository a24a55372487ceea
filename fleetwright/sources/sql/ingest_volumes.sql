WITH newest AS (
    SELECT if(json_type(entry, '$.VolumeId') = 'VARCHAR', entry ->> '$.VolumeId', NULL) AS volume_id,
           if(json_type(entry, '$.Attachments[0].InstanceId') = 'VARCHAR', entry ->> '$.Attachments[0].InstanceId',
               NULL)
               AS instance_id,
           if(json_type(entry, '$.VolumeType') = 'VARCHAR', entry ->> '$.VolumeType', NULL) AS volume_type,
           if(json_type(entry, '$.Size') LIKE '%INT', try_cast(entry ->> '$.Size' AS INT), NULL) AS size_gib,
           if(json_type(entry, '$.Iops') LIKE '%INT', try_cast(entry ->> '$.Iops' AS INT), NULL) AS iops,
           if(json_type(entry, '$.Throughput') LIKE '%INT', try_cast(entry ->> '$.Throughput' AS INT), NULL)
               AS throughput
    FROM {{page_entries}}
    WHERE endpoint = 'volumes' AND volume_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY volume_id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1)
FROM newest WHERE volume_type IN ('gp2', 'io1', 'io2', 'st1', 'sc1') AND size_gib <> 8
