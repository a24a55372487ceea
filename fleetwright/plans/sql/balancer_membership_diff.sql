SELECT cluster_tag, list_filter(wanted, lambda id: NOT list_contains(held, id)) AS missing_ids,
       list_filter(held, lambda id: NOT list_contains(wanted, id)) AS extra_ids, held = wanted AS sets_equal
FROM {{balancer_sets}}
