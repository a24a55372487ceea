WITH activities AS (
    SELECT crawl_id, list(entry ->> 'StatusCode' ORDER BY fetched_at, page_id, place) AS reports,
           if(list_contains(reports, 'Failed'), 'Failed', reports[-1]) AS status
    FROM {{page_entries}}
    WHERE endpoint = 'activities'
      AND json_type(entry, '$.ActivityId') = 'VARCHAR' AND json_type(entry, '$.StatusCode') = 'VARCHAR'
    GROUP BY crawl_id, entry ->> 'ActivityId')
SELECT crawl_id, count(*) AS activity_count, count(*) FILTER (status = 'Successful') AS successful_count,
       count(*) FILTER (status = 'Failed') AS failed_count,
       CASE WHEN bool_and(status = 'Successful') THEN 'done'
            WHEN bool_and(status IN ('Successful', 'Failed')) THEN 'failed' ELSE 'waiting' END AS outcome
FROM activities
GROUP BY crawl_id
