SELECT *, count(*) OVER (PARTITION BY cluster_tag, batch_no) AS batch_size
FROM (SELECT instance_id, cluster_tag,
             (row_number() OVER (PARTITION BY cluster_tag ORDER BY instance_id) + 2) // 3 AS batch_no
      FROM instances WHERE cluster_tag IS NOT NULL AND lifecycle_state = 'Standby')
