-- Every sighting of a machine in the listings.
SELECT *, if(json_type(entry, '$.InstanceId') = 'VARCHAR', entry ->> '$.InstanceId', NULL) AS instance_id,
       if(json_type(entry, '$.State.Name') = 'VARCHAR', entry ->> '$.State.Name', NULL) AS instance_state
FROM {{page_entries}}
WHERE endpoint = 'instances' AND instance_id IS NOT NULL
