-- Overlapping bigrams within each distinct line.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
arr AS (SELECT book_id, line_no, regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS w FROM lines),
pos AS (SELECT book_id, line_no, w, unnest(generate_series(1, len(w) - 1)) AS pos FROM arr WHERE len(w) >= 2)
SELECT book_id, line_no, pos::INTEGER AS pos, w[pos] || ' ' || w[pos + 1] AS bigram FROM pos
