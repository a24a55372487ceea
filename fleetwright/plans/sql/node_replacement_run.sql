SELECT o.operation_id, o.cluster_tag, gates.first_failed_gate AS failed_gate, capacity.action AS capacity_action,
       coalesce(hydration.outcome, 'not_started') AS hydration_outcome, coalesce(balancer.n, 0) AS balancer_changes,
       coalesce(moves.n, 0) AS coordinator_moves, coalesce(drain.outcome, 'not_started') AS drain_outcome,
       coalesce(retire.n, 0) AS retire_steps_ready, coalesce(drifted.n, 0) AS drifted_jobs
FROM operations o
JOIN {{repave_pre_check}} gates USING (cluster_tag)
LEFT JOIN (SELECT cluster_tag, count(*) AS n FROM {{balancer_refresh_plan}} GROUP BY ALL) balancer USING (cluster_tag)
LEFT JOIN (SELECT cluster_tag, count(*) AS n FROM {{changefeed_coordinator_moves}} GROUP BY ALL) moves
    USING (cluster_tag)
LEFT JOIN (SELECT cluster_tag, count(*) AS n FROM {{retire_plan}} WHERE readiness = 'ready' GROUP BY ALL) retire
    USING (cluster_tag)
LEFT JOIN (SELECT operation_id, count(*) AS n FROM {{changefeed_drift}} GROUP BY ALL) drifted USING (operation_id)
LEFT JOIN {{capacity_plan}} capacity USING (operation_id)
LEFT JOIN {{hydration_wait}} hydration USING (operation_id)
LEFT JOIN {{connection_drain_wait}} drain USING (operation_id)
WHERE o.operation_type = 'repave' AND o.status = 'running'
