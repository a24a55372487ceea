WITH fired AS (SELECT DISTINCT * FROM alerts),
matchers AS (SELECT slug, starts_at, ends_at, unnest(label_matchers) AS m FROM mute_rules),
mutings AS (
    SELECT alert_id, slug
    FROM fired JOIN matchers ON starts_at <= fired_at AND fired_at < ends_at
    GROUP BY alert_id, slug
    HAVING bool_and(coalesce(m.match_type = 'EXACT' AND m.label_value =
        CASE m.label WHEN 'cluster' THEN cluster_tag WHEN 'Description' THEN description
                     WHEN 'region' THEN region WHEN 'severity' THEN severity END, false)))
SELECT alert_id, cluster_tag, fired_at, count(slug) AS rule_count, count(slug) > 0 AS muted, min(slug) AS first_slug
FROM fired LEFT JOIN mutings USING (alert_id)
GROUP BY alert_id, cluster_tag, fired_at
