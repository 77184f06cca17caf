-- Lower-cased sentences of each distinct line: cut at white space after . ! or ?
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
marked AS (SELECT book_id, line_no,
                  regexp_replace(lower(text), '([.!?])\s+', '\1' || chr(1), 'g') AS t FROM lines WHERE text IS NOT NULL),
pieces AS (SELECT book_id, line_no, string_split(t, chr(1)) AS p FROM marked),
kept AS (SELECT book_id, line_no, list_filter(p, lambda x: x <> '') AS p FROM pieces)
SELECT book_id, line_no, unnest(generate_series(1, len(p)))::INTEGER AS sentence_pos, unnest(p) AS sentence
FROM kept WHERE len(p) > 0
