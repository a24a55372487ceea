-- Every line of every role file, with its three parts if it has them.
SELECT * EXCLUDE (content, lines, line), string_split(line, ':') AS parts,
       len(parts) = 3 AND NOT list_contains(parts, '') AS is_valid,
       if(is_valid, parts[1], NULL) AS role_type, if(is_valid, parts[2], NULL) AS database_name,
       if(is_valid, parts[3], NULL) AS role_name,
       CASE WHEN is_service THEN object_key
            WHEN len(string_split(object_key, '_')) = 3 THEN split_part(object_key, '_', 1) END AS cluster_name
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
      FROM (SELECT *, string_split(coalesce(content, ''), E'\n') AS lines FROM role_files))
