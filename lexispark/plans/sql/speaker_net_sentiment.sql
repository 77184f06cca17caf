-- Positive, negative and net binary-lexicon non-stop words per speaker.
WITH toks AS (SELECT speaker, unnest(regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word
         FROM call_transcripts WHERE speaker IS NOT NULL),
kept AS (SELECT * FROM toks WHERE word NOT IN (SELECT word FROM stop_lists)),
lex AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'binary'),
m AS (SELECT speaker, count(*) FILTER (WHERE sentiment = 'positive') AS positive, count(*) FILTER (WHERE sentiment = 'negative') AS negative
      FROM kept JOIN lex USING (word) GROUP BY speaker)
SELECT speaker, positive, negative, positive - negative AS sentiment FROM m
