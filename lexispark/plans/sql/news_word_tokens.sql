-- One row per word of every distinct article, with its position.
WITH a AS (SELECT feed_id, company, symbol, fetched_at, unnest(articles, recursive := true) FROM news_feeds),
arts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, feed_id) AS rk FROM a) WHERE rk = 1),
w AS (SELECT id, company, datetimestamp, heading, regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS ws FROM arts)
SELECT id, p::INTEGER AS pos, company, datetimestamp, heading, ws[p] AS word
FROM w, range(1, len(ws) + 1) t(p)
