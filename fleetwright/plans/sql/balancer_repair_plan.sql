WITH balanced AS (FROM clusters WHERE deployment_env <> 'staging' AND balancer_members IS NOT NULL),
held AS (
    SELECT cluster_tag, b.instance_id, b.member_state FROM balanced, unnest(balancer_members) AS u(b)
    WHERE b.instance_id IS NOT NULL),
idle AS (FROM held WHERE member_state IS DISTINCT FROM 'InService'),
healthy AS (FROM {{group_members}} SEMI JOIN balanced USING (cluster_tag) WHERE health_status = 'Healthy')
SELECT cluster_tag, instance_id, 'register' AS action FROM healthy ANTI JOIN held USING (cluster_tag, instance_id)
UNION
SELECT cluster_tag, instance_id, 'register_again' FROM idle
UNION
SELECT cluster_tag, instance_id, 'deregister'
FROM held ANTI JOIN idle USING (cluster_tag, instance_id) ANTI JOIN healthy USING (cluster_tag, instance_id)
WHERE cluster_tag IN (SELECT cluster_tag FROM healthy)
