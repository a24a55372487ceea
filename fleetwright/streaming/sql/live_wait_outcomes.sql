-- The clock is the newest poll, to the millisecond.
SELECT w.* REPLACE (
    if(outcome = 'timeout' AND if(wait_kind = 'pause', pause_from, resume_from) + INTERVAL 300 SECOND
                               > (SELECT date_trunc('millisecond', max(polled_at)) FROM job_polls),
       'waiting', outcome) AS outcome)
FROM {{changefeed_wait_outcomes}} w JOIN operations USING (operation_id)
