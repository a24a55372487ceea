SELECT endpoint, account_name, region, count(*) AS page_count, count(*) FILTER (is_usable) AS usable_count,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS http_error_count,
       count(*) FILTER (http_status = 200 AND coalesce(body, '') = '') AS empty_body_count,
       count(*) FILTER (http_status = 200 AND body <> '' AND NOT is_usable) AS not_one_json_object_count,
       max(fetched_at) FILTER (is_usable) AS last_usable_at
FROM (SELECT *, page_id IN (SELECT page_id FROM {{usable_pages}}) AS is_usable FROM api_pages)
GROUP BY endpoint, account_name, region
