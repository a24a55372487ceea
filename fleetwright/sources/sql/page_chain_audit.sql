WITH RECURSIVE pages AS MATERIALIZED (
    SELECT crawl_id, page_token,
           if(json_type(doc, '$.NextToken') = 'VARCHAR', doc ->> '$.NextToken', NULL) AS next_token
    FROM {{usable_pages}}
    QUALIFY row_number() OVER (PARTITION BY crawl_id, page_token ORDER BY page_id DESC) = 1),
visited AS (
    FROM pages WHERE page_token IS NULL
    UNION
    SELECT p.* FROM visited v JOIN pages p ON p.crawl_id = v.crawl_id AND p.page_token = v.next_token),
walks AS (
    SELECT v.crawl_id, count(*) AS reached, bool_or(v.next_token IS NULL) AS ended,
           max(v.next_token) FILTER (p.crawl_id IS NULL) AS missing_token
    FROM visited v LEFT JOIN pages p ON p.crawl_id = v.crawl_id AND p.page_token = v.next_token
    GROUP BY v.crawl_id)
SELECT crawl_id, (SELECT count(*) FROM pages p WHERE p.crawl_id = c.crawl_id) AS usable_pages,
       coalesce(reached, 0) AS reached_pages,
       CASE WHEN reached IS NULL THEN 'no_start' WHEN ended THEN 'complete'
            WHEN missing_token IS NOT NULL THEN 'broken' ELSE 'loop' END AS outcome,
       missing_token
FROM (SELECT DISTINCT crawl_id FROM api_pages) c LEFT JOIN walks USING (crawl_id)
