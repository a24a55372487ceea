WITH newest AS (
    SELECT *, list_filter(json_extract(entry, '$.Tags[*]'), lambda t: (t ->> 'Key') = 'db_cluster_name')[1] AS tag
    FROM {{instance_sightings}}
    QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1)
SELECT instance_id, if(json_type(tag, '$.Value') = 'VARCHAR', tag ->> '$.Value', NULL) AS cluster_tag,
       if(json_type(entry, '$.InstanceType') = 'VARCHAR', entry ->> '$.InstanceType', NULL) AS instance_type,
       instance_state,
       if(json_type(entry, '$.PrivateIpAddress') = 'VARCHAR', entry ->> '$.PrivateIpAddress', NULL) AS private_ip,
       if(json_type(entry, '$.Placement.AvailabilityZone') = 'VARCHAR', entry ->> '$.Placement.AvailabilityZone', NULL)
           AS availability_zone,
       CASE WHEN regexp_matches(entry ->> 'LaunchTime', 'T.*(Z|[+-]\d\d:\d\d)$')
            THEN make_timestamp(epoch_us(try_cast(entry ->> 'LaunchTime' AS TIMESTAMPTZ))) END AS launch_time,
       coalesce(instance_state NOT IN ('terminated', 'shutting-down'), true) AS is_live, page_id
FROM newest
