WITH last_attempts AS (
    FROM check_attempts QUALIFY row_number() OVER (PARTITION BY workflow_id, cluster_tag ORDER BY exec_time DESC) = 1)
SELECT workflow_id, cluster_tag, check_type, exec_time AS failed_at,
       if(deployment_env = 'prod', 'prod', 'staging') AS channel,
       json_object('blocks', json_array(
           {'type': 'section', 'text': {'type': 'mrkdwn', 'text':
               'Health check run ' || workflow_id || ' stopped because step ' || check_type || ' broke.'}},
           {'type': 'section', 'fields': [{'type': 'mrkdwn', 'text': E'*Cluster Name*\n' || cluster_name}]},
           {'type': 'section', 'fields': [{'type': 'mrkdwn', 'text': E'*Env*\n' || deployment_env}]},
           {'type': 'section', 'fields': [{'type': 'mrkdwn', 'text': E'*Region*\n' || region}]}))::VARCHAR AS payload
FROM last_attempts JOIN clusters USING (cluster_tag)
WHERE step_status = 'Failure'
