-- Top 10 distinctive non-stop words per company by tf-idf, ties kept.
WITH a AS (SELECT feed_id, company, symbol, fetched_at, unnest(articles, recursive := true) FROM news_feeds),
arts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, feed_id) AS rk FROM a) WHERE rk = 1),
toks AS (SELECT company, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM arts),
kept AS (SELECT * FROM toks WHERE word NOT IN (SELECT word FROM stop_lists)),
counts AS (SELECT company, word, count(*) AS n FROM kept GROUP BY ALL),
w AS (SELECT company, word, n, (n / sum(n) OVER (PARTITION BY company)) * ln((SELECT count(DISTINCT company) FROM counts) / count(*) OVER (PARTITION BY word)) AS tf_idf FROM counts)
SELECT company, word, n, tf_idf FROM (SELECT *, rank() OVER (PARTITION BY company ORDER BY tf_idf DESC) AS rk FROM w) WHERE rk <= 10
