WITH totals AS (
    SELECT cluster_tag, node_id, count(s) AS store_count,
           coalesce(sum(s.replicas), 0)::BIGINT AS replicas,
           coalesce(sum(s.overreplicated), 0)::BIGINT AS overreplicated,
           coalesce(sum(s.unavailable), 0)::BIGINT AS unavailable,
           coalesce(sum(s.underreplicated), 0)::BIGINT AS underreplicated,
           coalesce(sum(s.applied_snapshots), 0)::BIGINT AS applied_snapshots
    FROM nodes LEFT JOIN (SELECT cluster_tag, node_id, unnest(stores) AS s FROM nodes) USING (cluster_tag, node_id)
    GROUP BY ALL)
SELECT *, (sum(overreplicated + unavailable + underreplicated) OVER (PARTITION BY cluster_tag))::BIGINT
              AS cluster_unhealthy_ranges,
       cluster_unhealthy_ranges > 0 AS cluster_unhealthy
FROM totals
