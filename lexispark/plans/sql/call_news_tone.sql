-- Tone of a company's news in the 30 days before and after each earnings call.
WITH lex AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'binary'),
a AS (SELECT article_id, company, (published AT TIME ZONE 'UTC')::DATE AS day, regexp_extract_all(lower(coalesce(text, '')), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS ws FROM news_archive),
m AS (SELECT article_id, count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative') AS net
  FROM (SELECT article_id, unnest(ws) AS word FROM a) JOIN lex USING (word) GROUP BY article_id),
t AS (SELECT a.*, len(ws) AS n, coalesce(net, 0) AS net FROM a LEFT JOIN m USING (article_id)),
c AS (SELECT call_id, company, TRY_CAST(call_date AS DATE) AS call_date FROM call_transcripts WHERE regexp_matches(call_date, '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(call_date AS DATE) IS NOT NULL),
j AS (SELECT c.*, t.article_id, t.n, t.net, t.day < c.call_date AS before FROM c LEFT JOIN t ON t.company = c.company AND abs(t.day - c.call_date) BETWEEN 1 AND 30)
SELECT call_id, company, call_date, count(article_id) FILTER (before) AS news_before, count(article_id) FILTER (NOT before) AS news_after,
  sum(net) FILTER (before) / nullif(sum(n) FILTER (before), 0) AS tone_before, sum(net) FILTER (NOT before) / nullif(sum(n) FILTER (NOT before), 0) AS tone_after
FROM j GROUP BY ALL
