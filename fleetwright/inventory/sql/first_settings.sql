-- Each cluster's first entry for every variable.
SELECT cluster_tag, deployment_env, s.variable, s.setting_value
FROM (SELECT *, unnest(settings) AS s, generate_subscripts(settings, 1) AS place FROM clusters)
WHERE s.variable IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cluster_tag, s.variable ORDER BY place) = 1
