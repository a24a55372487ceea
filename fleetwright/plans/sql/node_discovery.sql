SELECT cluster_tag, node_id,
       greatest(floor((1741953597000000 - epoch_us(updated_at)) / 10000000 + 0.5), 0)::BIGINT AS age,
       string_split(address, ':')[1] AS ip_address, string_split(address, ':')[2] AS port, availability_zone,
       by_id OR by_zone AS excluded
FROM {{node_exclusions}}
QUALIFY age = min(age) OVER (PARTITION BY cluster_tag)
