WITH series AS (
    SELECT *, if(json_type(entry, '$.value[1]') = 'VARCHAR', entry ->> '$.value[1]', NULL) AS text,
           if(json_type(entry, '$.value[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              try_cast(entry ->> '$.value[0]' AS DECIMAL(14, 3)), NULL) AS seconds
    FROM {{page_entries}}
    WHERE endpoint = 'metric_query' AND query_status = 'success')
SELECT page_id, place::INT AS series_no,
       if(json_type(entry, '$.metric.cluster') = 'VARCHAR', entry ->> '$.metric.cluster', NULL) AS cluster_label,
       if(json_type(entry, '$.metric.node_id') = 'VARCHAR', entry ->> '$.metric.node_id', NULL) AS node_label,
       make_timestamp((seconds * 1000)::BIGINT * 1000) AS sampled_at,
       CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS reading
FROM series
