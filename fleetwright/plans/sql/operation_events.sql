SELECT operation_id, (row_number() OVER history)::INT AS event_no, cluster_tag, operation_type, operator_name, event,
       happened_at, (lead(epoch_us(happened_at)) OVER history - epoch_us(happened_at)) // 1000000 AS seconds_to_next
FROM (SELECT *, unnest(range(7)) AS place,
             unnest(['created', 'hydration_began', 'cpu_checked', 'pause_began', 'resume_began', 'drain_began',
                     'completed']) AS event,
             unnest([created_at, hydration_from, cpu_check_at, pause_from, resume_from, drain_from,
                     if(status = 'completed', updated_at, NULL)]) AS happened_at
      FROM operations)
WHERE happened_at IS NOT NULL
WINDOW history AS (PARTITION BY operation_id ORDER BY happened_at, place)
