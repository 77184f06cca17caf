-- Frequent binary-lexicon words of earnings calls, each given to the sentiment where its rate most exceeds its mean rate.
WITH toks AS (SELECT unnest(regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM call_transcripts),
kept AS (SELECT word FROM toks WHERE word NOT IN (SELECT word FROM stop_lists UNION ALL SELECT 'cloud')),
lex AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'binary'),
c AS (SELECT word, sentiment, count(*) AS n FROM kept JOIN lex USING (word) GROUP BY ALL),
w AS (SELECT word, coalesce(sum(n) FILTER (WHERE sentiment = 'negative'), 0) AS neg,
                  coalesce(sum(n) FILTER (WHERE sentiment = 'positive'), 0) AS pos FROM c GROUP BY word),
r AS (SELECT word, neg, pos,
             neg / (SELECT sum(n) FROM c WHERE sentiment = 'negative') AS rn,
             pos / (SELECT sum(n) FROM c WHERE sentiment = 'positive') AS rp FROM w),
a AS (SELECT word,
             CASE WHEN rp - (rn + rp) / 2 > rn - (rn + rp) / 2 THEN 'positive' ELSE 'negative' END AS sentiment,
             CASE WHEN rp - (rn + rp) / 2 > rn - (rn + rp) / 2 THEN pos ELSE neg END::BIGINT AS n,
             CASE WHEN rp - (rn + rp) / 2 > rn - (rn + rp) / 2 THEN rp - (rn + rp) / 2 ELSE rn - (rn + rp) / 2 END AS excess
      FROM r)
SELECT word, sentiment, n, excess FROM a ORDER BY n DESC, word ASC LIMIT 100
