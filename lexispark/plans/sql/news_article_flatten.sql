-- One row per distinct article id, from the earliest feed holding it (ties: lower feed_id).
WITH a AS (SELECT feed_id, company, symbol, fetched_at, unnest(articles, recursive := true) FROM news_feeds)
SELECT id, feed_id, company, symbol, fetched_at, heading, datetimestamp, text
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, feed_id) AS rk FROM a) WHERE rk = 1
