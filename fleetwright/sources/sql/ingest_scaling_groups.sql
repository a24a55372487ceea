WITH newest AS (
    SELECT *, json_extract(entry, '$.Instances[*]') AS members
    FROM {{group_entries}}
    QUALIFY row_number() OVER (PARTITION BY account_name, region, group_name
                               ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1),
numbered AS (
    SELECT *, members[member_no] AS m
    FROM (SELECT *, unnest(range(least(len(members), 1), len(members) + 1))::INT AS member_no FROM newest))
SELECT account_name, region, group_name, member_no,
       if(json_type(entry, '$.DesiredCapacity') LIKE '%INT', try_cast(entry ->> '$.DesiredCapacity' AS INT), NULL)
           AS desired_capacity,
       if(json_type(m, '$.InstanceId') = 'VARCHAR', m ->> '$.InstanceId', NULL) AS instance_id,
       if(json_type(m, '$.LifecycleState') = 'VARCHAR', m ->> '$.LifecycleState', NULL) AS lifecycle_state,
       if(json_type(m, '$.HealthStatus') = 'VARCHAR', m ->> '$.HealthStatus', NULL) AS health_status,
       if(json_type(m, '$.AvailabilityZone') = 'VARCHAR', m ->> '$.AvailabilityZone', NULL) AS availability_zone,
       CASE WHEN regexp_matches(m ->> 'LaunchTime', 'T.*(Z|[+-]\d\d:\d\d)$')
            THEN make_timestamp(epoch_us(try_cast(m ->> 'LaunchTime' AS TIMESTAMPTZ))) END AS launch_time,
       page_id
FROM numbered
