WITH deciding AS (
    SELECT subject, fetched_at, page_id, doc -> 'muting_rule' AS rule FROM {{usable_pages}}
    WHERE endpoint = 'mute_rule' AND json_type(doc, '$.muting_rule') = 'OBJECT'
    UNION ALL
    SELECT subject, fetched_at, page_id, NULL FROM api_pages WHERE endpoint = 'mute_rule' AND http_status = 404),
newest AS (
    SELECT *, list_transform([rule ->> 'starts_at', rule ->> 'ends_at'], lambda text:
                  if(regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
                     try_strptime(text, '%Y-%m-%dT%H:%M:%SZ'), NULL)) AS times
    FROM deciding WHERE subject IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, page_id DESC) = 1)
SELECT subject AS slug, if(json_type(rule, '$.name') = 'VARCHAR', rule ->> '$.name', NULL) AS rule_name,
       coalesce(if(json_type(rule, '$.comment') = 'VARCHAR', rule ->> '$.comment', NULL), '') AS rule_comment,
       coalesce(json_array_length(rule, '$.label_matchers'), 0)::INT AS matcher_count,
       times[1] AS starts_at, times[2] AS ends_at, times[2] < TIMESTAMP '2025-03-14 12:00:00' AS expired
FROM newest
WHERE rule IS NOT NULL
