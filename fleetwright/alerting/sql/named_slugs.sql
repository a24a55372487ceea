-- The slugs of operations whose list is one whole JSON array of strings.
SELECT operation_id, status, unnest(json_extract_string(doc, '$[*]')) AS slug
FROM (SELECT *, CASE WHEN json_valid(mute_slugs) THEN mute_slugs::JSON END AS doc FROM operations)
WHERE list_distinct(json_type(doc, '$[*]')) = ['VARCHAR']
