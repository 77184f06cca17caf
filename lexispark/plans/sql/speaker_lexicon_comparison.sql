-- Sentiment of each speaker's non-stop words under the scored, binary and emotions lexicons.
WITH toks AS (SELECT speaker, unnest(regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word
         FROM call_transcripts WHERE speaker IS NOT NULL),
kept AS (SELECT * FROM toks WHERE word NOT IN (SELECT word FROM stop_lists)),
w AS (SELECT DISTINCT 'scored' AS method, word, value AS weight FROM lexicon_words WHERE lexicon = 'scored'
      UNION ALL SELECT 'binary', word, CASE WHEN sentiment = 'positive' THEN 1 ELSE -1 END
        FROM (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'binary' AND sentiment IN ('positive', 'negative'))
      UNION ALL SELECT 'emotions', word, CASE WHEN sentiment = 'positive' THEN 1 ELSE -1 END
        FROM (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'emotions' AND sentiment IN ('positive', 'negative')))
SELECT method, speaker, sum(weight)::BIGINT AS sentiment FROM kept JOIN w USING (word) GROUP BY ALL
