SELECT operation_id, round_no, cluster_tag, initial_size + 3 AS in_service_size,
       current_size + 3 * round_no AS size_after
FROM (SELECT *, unnest(range(1, grow_rounds + 1)) AS round_no FROM {{capacity_plan}})
