WITH sightings AS (
    SELECT *, min(fetched_at) FILTER (instance_state = 'shutting-down') OVER (PARTITION BY instance_id) AS began_at
    FROM {{instance_sightings}})
SELECT instance_id, began_at,
       min(fetched_at) FILTER (instance_state = 'terminated' AND fetched_at >= began_at) AS terminated_at,
       (epoch_us(terminated_at) - epoch_us(began_at)) // 1000000 AS wait_seconds,
       if(terminated_at IS NULL, 'waiting', 'terminated') AS outcome
FROM sightings
WHERE began_at IS NOT NULL
GROUP BY instance_id, began_at
