SELECT operation_id, o.cluster_tag, count(alert_id) AS alert_count, count(*) FILTER (muted) AS muted_count,
       count(*) FILTER (NOT muted) AS leaked_count, min(fired_at) FILTER (NOT muted) AS first_leak_at
FROM operations o
LEFT JOIN {{alert_suppression}} a
    ON a.cluster_tag = o.cluster_tag AND fired_at >= created_at
   AND fired_at < coalesce(if(status = 'completed', updated_at, NULL), TIMESTAMP '2025-03-14 12:00:00')
GROUP BY operation_id, o.cluster_tag
