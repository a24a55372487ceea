-- One row per entry in the list that each kind of page carries.
SELECT * EXCLUDE (body, doc, entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
FROM (SELECT *, doc ->> 'status' AS query_status,
             CASE endpoint WHEN 'scaling_groups' THEN json_extract(doc, '$.AutoScalingGroups[*]')
                           WHEN 'instances' THEN json_extract(doc, '$.Reservations[*].Instances[*]')
                           WHEN 'volumes' THEN json_extract(doc, '$.Volumes[*]')
                           WHEN 'secrets' THEN json_extract(doc, '$.SecretList[*]')
                           WHEN 'nodes' THEN json_extract(doc, '$.nodes[*]')
                           WHEN 'balancer_health' THEN json_extract(doc, '$.InstanceStates[*]')
                           WHEN 'activities' THEN json_extract(doc, '$.Activities[*]')
                           WHEN 'metric_query' THEN json_extract(doc, '$.data.result[*]') END AS entries
      FROM {{usable_pages}})
