WITH fired AS (SELECT DISTINCT * FROM alerts),
deciding AS (
    SELECT subject AS slug, fetched_at, page_id, doc -> 'muting_rule' AS rule FROM {{usable_pages}}
    WHERE endpoint = 'mute_rule' AND json_type(doc, '$.muting_rule') = 'OBJECT'
    UNION ALL
    SELECT subject, fetched_at, page_id, NULL FROM api_pages WHERE endpoint = 'mute_rule' AND http_status = 404),
answers AS (
    SELECT slug, fetched_at, page_id,
           list_transform([rule ->> 'starts_at', rule ->> 'ends_at'], lambda text:
               if(regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
                  try_strptime(text, '%Y-%m-%dT%H:%M:%SZ'), NULL)) AS times,
           list_transform(json_extract(rule, '$.label_matchers[*]'), lambda m: [
               m ->> '$.name', m ->> '$.type', if(json_type(m, '$.value') = 'VARCHAR', m ->> '$.value', NULL)])
               AS matchers
    FROM deciding WHERE slug IS NOT NULL
    UNION ALL
    SELECT slug, TIMESTAMP '-infinity', NULL, [starts_at, ends_at],
           list_transform(label_matchers, lambda m: [m.label, m.match_type, m.label_value])
    FROM mute_rules),
followed AS (
    SELECT *, lead(fetched_at, 1, TIMESTAMP 'infinity') OVER (PARTITION BY slug ORDER BY fetched_at, page_id) AS next_at
    FROM answers),
mutings AS (
    SELECT alert_id, slug, page_id
    FROM fired JOIN (SELECT *, unnest(matchers) AS m FROM followed)
      ON fetched_at <= fired_at AND fired_at < next_at AND times[1] <= fired_at AND fired_at < times[2]
    GROUP BY alert_id, slug, page_id
    HAVING bool_and(coalesce(m[2] = 'EXACT' AND m[3] =
        CASE m[1] WHEN 'cluster' THEN cluster_tag WHEN 'Description' THEN description
                  WHEN 'region' THEN region WHEN 'severity' THEN severity END, false)))
SELECT alert_id, cluster_tag, fired_at, count(slug) AS rule_count, count(slug) > 0 AS muted, min(slug) AS first_slug,
       first(page_id ORDER BY slug) AS rule_page_id
FROM fired LEFT JOIN mutings USING (alert_id)
GROUP BY alert_id, cluster_tag, fired_at
