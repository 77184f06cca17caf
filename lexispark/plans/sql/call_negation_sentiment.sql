-- Summed word values of each call, plain and with negated words turned round.
WITH w AS (SELECT call_id, regexp_extract_all(lower(coalesce(aggregated_text, '')), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS ws FROM call_transcripts),
t AS (SELECT call_id, unnest(ws) AS word, unnest(list_prepend('', ws[:-2])) AS earlier FROM w),
m AS (SELECT call_id, value, earlier IN ('not', 'no', 'never', 'without') AS turned FROM t JOIN lexicon_words l ON t.word = l.word AND l.lexicon = 'scored' AND l.value IS NOT NULL),
s AS (SELECT call_id, count(*) AS scored, count(*) FILTER (turned) AS negated, sum(value) AS naive, sum(CASE WHEN turned THEN -value ELSE value END) AS adjusted FROM m GROUP BY call_id)
SELECT c.call_id, speaker, company, len(ws)::BIGINT AS words, coalesce(scored, 0) AS scored, coalesce(negated, 0) AS negated,
  coalesce(naive, 0)::BIGINT AS naive, coalesce(adjusted, 0)::BIGINT AS adjusted
FROM call_transcripts c JOIN w USING (call_id) LEFT JOIN s USING (call_id)
