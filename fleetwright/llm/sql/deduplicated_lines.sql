WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), firsts AS (
    SELECT line, length(line) AS size, min([doc_id, number]) AS place
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY line
), long_lines AS (
    -- Two edits change at most four words, which spares most pairs the full comparison.
    SELECT *, list_distinct(list_transform(string_split(line, ' '), lambda word: hash(word))) AS words
    FROM firsts WHERE size >= 20
), near AS (
    SELECT DISTINCT later.line
    FROM (SELECT *, unnest(range(size - 2, size + 3)) AS other_size FROM long_lines) AS later
    JOIN long_lines AS earlier ON earlier.size = later.other_size AND earlier.place < later.place
    WHERE CASE WHEN len(list_intersect(later.words, earlier.words)) >= len(later.words) - 4
               THEN levenshtein(later.line, earlier.line) <= 2 END
), judged AS (
    SELECT doc_id, number, line, coalesce([doc_id, number] > place, false) AS is_copy,
           line IN (SELECT line FROM near) AS is_near
    FROM lines LEFT JOIN firsts USING (line)
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (is_copy) AS n_exact,
       count(*) FILTER (is_near AND NOT is_copy) AS n_near,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_copy AND NOT is_near),
                left(any_value(text), 0)) AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
