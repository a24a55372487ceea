WITH samples AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY cluster_tag, metric, scrape_job, node_id ORDER BY ts)
                  AS gap
    FROM (SELECT *, count(*) AS copies FROM metric_samples GROUP BY ALL))
SELECT cluster_tag, metric, scrape_job, sum(copies)::BIGINT AS row_count, count(*) AS sample_count,
       count(DISTINCT node_id) AS node_count,
       count(*) FILTER (metric_value IS NULL OR NOT isfinite(metric_value)) AS bad_count,
       count(*) FILTER (received_at > ts + INTERVAL 60 SECOND) AS late_count,
       count(*) FILTER (gap > 90000000) AS long_gap_count, max(gap) // 1000 AS max_gap_ms
FROM samples
GROUP BY cluster_tag, metric, scrape_job
