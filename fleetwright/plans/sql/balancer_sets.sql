-- Per load balancer, the ids that it holds and those that it should hold.
SELECT cluster_tag, deployment_env,
       list_sort(list_distinct(list_transform(balancer_members, lambda b: b.instance_id))) AS held,
       coalesce((SELECT list(instance_id ORDER BY instance_id) FROM {{group_members}} m
                 WHERE m.cluster_tag = c.cluster_tag
                   AND NOT coalesce(list_contains(c.old_instance_ids, instance_id), false)), []) AS wanted
FROM clusters c
WHERE balancer_members IS NOT NULL
