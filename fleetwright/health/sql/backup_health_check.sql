SELECT cluster_tag,
       CASE WHEN schedules IS NULL THEN 'error' WHEN active = 2 THEN 'pass' ELSE 'fail' END AS check_result,
       CASE WHEN schedules IS NOT NULL THEN active END AS active_count
FROM (SELECT *, (SELECT count(*) FROM unnest(schedules) AS u(s)
                 WHERE s.label = 'backup_schedule' AND s.schedule_status = 'ACTIVE') AS active
      FROM clusters)
