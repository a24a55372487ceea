SELECT cluster_tag, node_id, build_tag, server_version,
       count(DISTINCT build_tag) OVER (PARTITION BY cluster_tag) AS build_count,
       count(*) OVER (PARTITION BY cluster_tag, build_tag) AS build_node_count,
       server_version IS DISTINCT FROM string_split(build_tag[2:], '.')[1] || '.' || string_split(build_tag[2:], '.')[2]
           AS mismatched
FROM nodes SEMI JOIN clusters USING (cluster_tag)
QUALIFY build_count > 1
