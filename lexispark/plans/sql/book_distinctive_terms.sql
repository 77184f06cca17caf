-- Top 15 words per book by tf-idf, ties kept.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
toks AS (SELECT book_id, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM lines),
counts AS (SELECT book_id, word, count(*) AS n FROM toks GROUP BY ALL),
w AS (
  SELECT book_id, word, n,
         n / sum(n) OVER (PARTITION BY book_id) AS tf,
         ln((SELECT count(DISTINCT book_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS idf
  FROM counts),
r AS (SELECT *, tf * idf AS tf_idf, rank() OVER (PARTITION BY book_id ORDER BY tf * idf DESC) AS rk FROM w)
SELECT book_id, word, n, tf, idf, tf_idf FROM r WHERE rk <= 15
