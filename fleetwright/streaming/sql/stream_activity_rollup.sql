SELECT * FROM {{scaling_activity_rollup}}
