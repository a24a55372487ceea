-- The clock is the metric's newest usable sample, to the millisecond.
WITH clock AS (
    SELECT date_trunc('millisecond', max(ts)) AS newest FROM {{finite_samples}}
    WHERE metric = 'sql.conns')
SELECT w.* REPLACE (
    if(outcome = 'complete' OR drain_from + to_minutes(greatest(timeout_mins, 0)) <= (FROM clock),
       outcome, 'waiting') AS outcome)
FROM {{connection_drain_wait}} w JOIN operations USING (operation_id)
