SELECT slug, starts_at, ends_at, ends_at < TIMESTAMP '2025-03-14 12:00:00' AS expired
FROM mute_rules
WHERE slug NOT IN (SELECT slug FROM {{named_slugs}} WHERE status = 'completed')
