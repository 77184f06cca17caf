-- Cosine of each call's non-stop words with those of the company's call before, and the share of new words.
WITH d AS (SELECT call_id, company, TRY_CAST(call_date AS DATE) AS call_date, aggregated_text FROM call_transcripts WHERE regexp_matches(call_date, '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(call_date AS DATE) IS NOT NULL),
t AS (SELECT call_id, unnest(regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM d),
c AS (SELECT call_id, word, count(*)::DOUBLE AS n FROM t WHERE word NOT IN (SELECT word FROM stop_lists) GROUP BY ALL),
s AS (SELECT call_id, sum(n * n) AS squares, count(*) AS terms FROM c GROUP BY call_id),
o AS (SELECT call_id, company, call_date, squares, terms, lag(call_id) OVER (PARTITION BY company ORDER BY call_date, call_id) AS previous_call_id FROM d JOIN s USING (call_id)),
b AS (SELECT o.call_id, sum(x.n * y.n) AS product, count(*) AS common FROM o JOIN c x ON x.call_id = o.call_id JOIN c y ON y.call_id = o.previous_call_id AND y.word = x.word GROUP BY o.call_id)
SELECT o.call_id, o.company, o.call_date, o.previous_call_id,
  CASE WHEN o.previous_call_id IS NOT NULL THEN coalesce(product, 0) / (sqrt(o.squares) * sqrt(p.squares)) END AS similarity,
  CASE WHEN o.previous_call_id IS NOT NULL THEN (o.terms - coalesce(common, 0)) / o.terms END AS new_share
FROM o LEFT JOIN b USING (call_id) LEFT JOIN s p ON p.call_id = o.previous_call_id
