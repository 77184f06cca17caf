-- Top 15 non-stop-word bigrams per book by tf-idf, ties kept.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines), arr AS (SELECT book_id, regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS w FROM lines),
bg AS (SELECT book_id, w[i] AS word1, w[i + 1] AS word2 FROM (SELECT book_id, w, unnest(generate_series(1, len(w) - 1)) AS i FROM arr WHERE len(w) >= 2)),
kept AS (SELECT * FROM bg WHERE word1 NOT IN (SELECT word FROM stop_lists) AND word2 NOT IN (SELECT word FROM stop_lists)),
c AS (SELECT book_id, word1 || ' ' || word2 AS bigram, count(*) AS n FROM kept GROUP BY ALL),
w AS (SELECT book_id, bigram, n, n / sum(n) OVER (PARTITION BY book_id) AS tf,
             ln((SELECT count(DISTINCT book_id) FROM c) / count(*) OVER (PARTITION BY bigram)) AS idf FROM c)
SELECT book_id, bigram, n, tf, idf, tf * idf AS tf_idf
FROM (SELECT *, rank() OVER (PARTITION BY book_id ORDER BY tf * idf DESC) AS rk FROM w) WHERE rk <= 15
