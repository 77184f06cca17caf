-- Scored words after not/no/never/without in call bigrams (stop words kept), top 20 by |n * value|.
WITH arr AS (SELECT regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS w FROM call_transcripts),
bg AS (SELECT w[i] AS word1, w[i + 1] AS word2 FROM (SELECT w, unnest(generate_series(1, len(w) - 1)) AS i FROM arr WHERE len(w) >= 2)),
sc AS (SELECT DISTINCT word, value FROM lexicon_words WHERE lexicon = 'scored'),
c AS (SELECT word1, word2, sc.value::INTEGER AS value, count(*) AS n FROM bg JOIN sc ON bg.word2 = sc.word
      WHERE word1 IN ('not', 'no', 'never', 'without') GROUP BY ALL)
SELECT word1, word2, value, n, (n * value)::BIGINT AS contribution FROM c
ORDER BY abs(n * value) DESC, word1, word2 LIMIT 20
