-- Clusters that have unhealthy ranges.
SELECT DISTINCT cluster_tag FROM {{range_health_rollup}} WHERE cluster_unhealthy
