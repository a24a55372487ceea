-- Changefeeds that were unfinished or recently finished at the snapshot.
SELECT * FROM {{latest_polls}} WHERE job_type = 'CHANGEFEED' AND is_recent
