-- The 10 words that add most to each binary sentiment over all earnings calls, ties kept.
WITH toks AS (SELECT unnest(regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM call_transcripts),
lex AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'binary' AND sentiment IN ('positive', 'negative')),
c AS (SELECT sentiment, word, count(*) AS n FROM toks JOIN lex USING (word) WHERE word NOT IN (SELECT word FROM stop_lists) GROUP BY ALL)
SELECT sentiment, word, n FROM (SELECT *, rank() OVER (PARTITION BY sentiment ORDER BY n DESC) AS rk FROM c) WHERE rk <= 10
