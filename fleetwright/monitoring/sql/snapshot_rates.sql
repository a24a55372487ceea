-- Both snapshot rates of each cluster, as text and as numbers.
WITH rates AS {{setting_lookup}}
SELECT cluster_tag, a.setting_value AS rebalance_rate, b.setting_value AS recovery_rate,
       a.setting_number AS rebalance_number, b.setting_number AS recovery_number
FROM rates a JOIN rates b USING (cluster_tag)
WHERE a.variable = 'kv.snapshot_rebalance.max_rate' AND b.variable = 'kv.snapshot_recovery.max_rate'
