SELECT slug, rule_name, if(was_extended, coalesce(rule_comment, ''), rule_comment) AS rule_comment, starts_at,
       if(was_extended, TIMESTAMP '2025-03-14 13:00:00', ends_at) AS ends_at, was_extended
FROM (SELECT *, slug IN (SELECT slug FROM {{named_slugs}} WHERE status = 'running') AS was_extended FROM mute_rules)
