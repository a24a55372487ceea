WITH newest AS (
    SELECT cluster_tag, json_extract(doc, '$.storeStatuses[*]') AS stores,
           if(json_type(doc, '$.desc.nodeId') LIKE '%INT', try_cast(doc ->> '$.desc.nodeId' AS BIGINT), NULL) AS node_id
    FROM {{usable_pages}}
    WHERE endpoint = 'node_detail' AND cluster_tag IS NOT NULL AND node_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cluster_tag, node_id ORDER BY fetched_at DESC, page_id DESC) = 1),
fields AS (
    SELECT cluster_tag, node_id, store_no,
           list_transform(json_extract(store, ['$.desc.storeId', '$.metrics.replicas',
                              '$.metrics."ranges.overreplicated"', '$.metrics."ranges.unavailable"',
                              '$.metrics."ranges.underreplicated"', '$.metrics."range.snapshots.applied-initial"']),
                          lambda field: if(json_type(field) LIKE '%INT', try_cast(field AS BIGINT), NULL)) AS numbers
    FROM (SELECT *, unnest(stores) AS store, generate_subscripts(stores, 1)::INT AS store_no FROM newest))
SELECT cluster_tag, node_id, store_no, numbers[1] AS store_id, numbers[2] AS replicas, numbers[3] AS overreplicated,
       numbers[4] AS unavailable, numbers[5] AS underreplicated, numbers[6] AS applied_snapshots
FROM fields
