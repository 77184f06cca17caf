-- One row per word of each distinct line with its position.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
arr AS (SELECT book_id, line_no, regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS w FROM lines)
SELECT book_id, line_no, unnest(generate_series(1, len(w)))::INTEGER AS word_pos, unnest(w) AS word
FROM arr WHERE len(w) > 0
