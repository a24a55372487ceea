WITH own AS {{first_settings}},
usual AS (
    SELECT deployment_env, variable, setting_value AS usual_value, count(*) AS usual_count
    FROM own WHERE setting_value IS NOT NULL
    GROUP BY deployment_env, variable, setting_value
    QUALIFY row_number() OVER (PARTITION BY deployment_env, variable ORDER BY usual_count DESC, usual_value) = 1)
SELECT c.cluster_tag, u.variable, own.setting_value, usual_value, usual_count,
       if(own.setting_value IS NULL, 'missing', 'differs') AS finding
FROM clusters c
JOIN usual u USING (deployment_env)
LEFT JOIN own ON own.cluster_tag = c.cluster_tag AND own.variable = u.variable
WHERE c.settings IS NOT NULL AND own.setting_value IS DISTINCT FROM usual_value
