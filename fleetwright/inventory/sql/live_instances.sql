-- Instances that are neither gone nor going.
SELECT * FROM instances WHERE instance_state NOT IN ('terminated', 'shutting-down')
