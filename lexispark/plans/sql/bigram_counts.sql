-- Occurrences of each non-stop-word bigram over all books.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines), arr AS (SELECT book_id, regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS w FROM lines),
bg AS (SELECT book_id, w[i] AS word1, w[i + 1] AS word2 FROM (SELECT book_id, w, unnest(generate_series(1, len(w) - 1)) AS i FROM arr WHERE len(w) >= 2)),
kept AS (SELECT * FROM bg WHERE word1 NOT IN (SELECT word FROM stop_lists) AND word2 NOT IN (SELECT word FROM stop_lists))
SELECT word1, word2, count(*) AS n FROM kept GROUP BY word1, word2
