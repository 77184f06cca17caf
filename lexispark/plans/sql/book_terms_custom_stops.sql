-- Top 15 words per book by tf-idf after removing the domain stop list; underscores stripped after scoring.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
toks AS (SELECT book_id, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM lines),
kept AS (SELECT * FROM toks WHERE word NOT IN (SELECT word FROM stop_lists WHERE lexicon = 'domain')),
counts AS (SELECT book_id, word, count(*) AS n FROM kept GROUP BY ALL),
w AS (SELECT book_id, word, n, (n / sum(n) OVER (PARTITION BY book_id)) * ln((SELECT count(DISTINCT book_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS tf_idf FROM counts)
SELECT book_id, replace(word, '_', '') AS word, word AS token, n, tf_idf
FROM (SELECT *, rank() OVER (PARTITION BY book_id ORDER BY tf_idf DESC) AS rk FROM w) WHERE rk <= 15
