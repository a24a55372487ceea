WITH RECURSIVE lines AS MATERIALIZED (
    SELECT workflow_id, row_number() OVER (PARTITION BY workflow_id ORDER BY cluster_tag, check_type) AS line_no,
           E'HEALTH CHECK REPORT\nworkflow_id: ' || workflow_id || E'\n' AS header,
           'cluster_name: ' || cluster_tag || ', check_type: ' || check_type || E', check_result: fail\n' AS line
    FROM {{failed_checks_export}}),
packed AS (
    SELECT *, 1 AS message_no, length(header || line) AS used FROM lines WHERE line_no = 1
    UNION ALL
    SELECT l.*, message_no + (used + length(l.line) > 3900)::INT,
           if(used + length(l.line) > 3900, length(l.header), used) + length(l.line)
    FROM packed p JOIN lines l ON l.workflow_id = p.workflow_id AND l.line_no = p.line_no + 1)
SELECT workflow_id, message_no, count(*) AS line_count, header || string_agg(line, '' ORDER BY line_no) AS message,
       to_json({'blocks': [{'type': 'section', 'text': {'type': 'mrkdwn', 'text': message}}]})::VARCHAR AS payload
FROM packed
GROUP BY workflow_id, message_no, header
