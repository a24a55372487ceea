WITH rules AS (
    SELECT operation_id, unnest([1, 2, 3, 4, 5]) AS rule_no, cluster_tag,
           unnest(['The count of live nodes has decreased', 'The count of live nodes has increased',
                   'Changefeed is Stopped', 'Underreplicated Range Detected', 'Incremental or full backup failed.'])
               AS description,
           region, '2025-03-14T12:00:00Z' AS starts_at, '2025-03-14T13:00:00Z' AS ends_at
    FROM operations JOIN clusters USING (cluster_tag)
    WHERE operation_type = 'repave' AND status = 'running')
SELECT *, 'mute-' || left(sha256(to_json([operation_id, description])::VARCHAR), 32)::UUID AS slug,
       to_json({'muting_rule': {
           'label_matchers': [{'name': 'cluster', 'type': 'EXACT', 'value': cluster_tag},
                              {'name': 'Description', 'type': 'EXACT', 'value': description},
                              {'name': 'region', 'type': 'EXACT', 'value': region}],
           'name': 'Node replacement', 'starts_at': starts_at, 'ends_at': ends_at}})::VARCHAR AS payload
FROM rules
