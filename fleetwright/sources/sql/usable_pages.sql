-- Pages with status 200 whose body is one whole JSON object.
SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
FROM api_pages
WHERE http_status = 200 AND json_type(doc) = 'OBJECT'
