WITH changes AS (
    SELECT *, list_filter(wanted, lambda id: NOT list_contains(held, id)) AS added
    FROM {{balancer_sets}} WHERE deployment_env <> 'staging')
SELECT cluster_tag, unnest(added) AS instance_id, 'register' AS action FROM changes
UNION ALL
SELECT cluster_tag, unnest(held), 'deregister' FROM changes WHERE len(added) > 0
