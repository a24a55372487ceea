-- Instances that belong to their cluster's scaling group.
SELECT * FROM instances WHERE lifecycle_state IS NOT NULL
