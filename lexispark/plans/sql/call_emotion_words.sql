-- Each speaker's uses of every word under each of its emotion labels.
WITH toks AS (SELECT speaker, unnest(regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM call_transcripts),
lex AS (SELECT DISTINCT word, sentiment AS label FROM lexicon_words WHERE lexicon = 'emotions' AND sentiment IS NOT NULL)
SELECT speaker, label, word, count(*) AS n FROM toks JOIN lex USING (word) WHERE word NOT IN (SELECT word FROM stop_lists) GROUP BY ALL
