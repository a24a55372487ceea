-- Every named scaling group in the listings.
SELECT *, if(json_type(entry, '$.AutoScalingGroupName') = 'VARCHAR', entry ->> '$.AutoScalingGroupName', NULL)
       AS group_name
FROM {{page_entries}}
WHERE endpoint = 'scaling_groups' AND group_name IS NOT NULL
