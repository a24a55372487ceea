SELECT cluster_tag, entries_updated, count(node_id) AS node_count,
       count(*) FILTER (by_id OR by_zone) AS excluded_before,
       count(*) FILTER (by_id OR (entries_updated > 0 AND availability_zone = 'us-west-2b')) AS excluded_after
FROM (SELECT cluster_tag, coalesce(len(list_filter(exclusion_config, lambda e: e.is_valid)), 0) AS entries_updated
      FROM clusters WHERE region = 'us-west-2')
LEFT JOIN {{node_exclusions}} USING (cluster_tag)
GROUP BY cluster_tag, entries_updated
