WITH events AS (
    SELECT *, unnest(['started', 'completed']) AS event_kind,
           unnest([created_at, if(status = 'completed', updated_at, NULL)]) AS happened_at
    FROM operations JOIN clusters USING (cluster_tag)
    WHERE operation_type = 'repave' AND deployment_env <> 'staging')
SELECT operation_id, event_kind, 'Repave ' || event_kind || ' for cluster ' || cluster_name || '.' AS message,
       epoch_us(happened_at) // 1000 AS updated_at_ms,
       strftime(timezone('America/Los_Angeles', timezone('UTC', happened_at)), '%Y-%m-%d %H:%M:%S') AS log_time,
       json_merge_patch('{}', json_object('service_name', 'database-fleet', 'tag', 'INFRASTRUCTURE_CHANGE',
                                          'updated_at_ms', updated_at_ms, 'message', message,
                                          'owner_id', nullif(operator_name, '')))::VARCHAR AS payload
FROM events
WHERE happened_at IS NOT NULL
