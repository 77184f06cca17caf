-- Top 10 words per month that surge compared with all months before, ties kept.
WITH t AS (SELECT strftime(published AT TIME ZONE 'UTC', '%Y%m') AS month, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM news_archive),
c AS (SELECT month, word, count(*) AS n FROM t WHERE word NOT IN (SELECT word FROM stop_lists) GROUP BY ALL),
m AS (SELECT month, sum(n)::DOUBLE AS total FROM c GROUP BY month),
e AS (SELECT c.month, c.word, c.n, m.total, (SELECT sum(total) FROM m y WHERE y.month < c.month) AS past,
  coalesce(sum(n) OVER (PARTITION BY word ORDER BY c.month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS earlier FROM c JOIN m USING (month)),
s AS (SELECT month, word, n, earlier,
  2 * (n * ln(n / (total * (n + earlier) / (total + past))) + CASE WHEN earlier > 0 THEN earlier * ln(earlier / (past * (n + earlier) / (total + past))) ELSE 0 END) AS score
  FROM e WHERE past > 0 AND n * past > earlier * total)
SELECT month, word, n, earlier, score FROM (SELECT *, rank() OVER (PARTITION BY month ORDER BY round(score, 9) DESC) AS rk FROM s) WHERE rk <= 10
