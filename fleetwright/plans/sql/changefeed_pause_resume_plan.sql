SELECT cluster_tag, job_id, plan_mode, status,
       if(plan_mode = 'resume_paused', 'RESUME', 'PAUSE') || ' JOB ' || job_id || ';' AS sql_text
FROM (SELECT *, unnest(['pause_all', 'pause_for_move', 'resume_paused']) AS plan_mode FROM {{current_changefeeds}})
JOIN clusters USING (cluster_tag)
WHERE len(old_instance_ids) > 0
  AND CASE plan_mode WHEN 'pause_for_move' THEN status NOT IN ('failed', 'canceled')
                     WHEN 'resume_paused' THEN status = 'paused' ELSE true END
