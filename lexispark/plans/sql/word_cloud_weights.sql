-- The 100 commonest non-stop words over all books and their relative size.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
toks AS (SELECT unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM lines),
kept AS (SELECT word FROM toks WHERE word NOT IN (SELECT word FROM stop_lists)),
counts AS (SELECT word, count(*) AS n FROM kept GROUP BY word)
SELECT word, n, n / (SELECT max(n) FROM counts) AS weight FROM counts ORDER BY n DESC, word ASC LIMIT 100
