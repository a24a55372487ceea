SELECT cluster_tag, group_name, min_size = desired_capacity AND min_size > 2 AS lowers_min,
       if(lowers_min, min_size - 1, min_size) AS min_size_during, min_size AS min_size_restored,
       desired_capacity > min_size_during AS standby_possible
FROM clusters
