-- Per speaker, words right before the commonest second word of non-stop-word call bigrams.
WITH arr AS (SELECT speaker, regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS w FROM call_transcripts),
bg AS (SELECT speaker, w[i] AS word1, w[i + 1] AS word2 FROM (SELECT speaker, w, unnest(generate_series(1, len(w) - 1)) AS i FROM arr WHERE len(w) >= 2)),
kept AS (SELECT * FROM bg WHERE word1 NOT IN (SELECT word FROM stop_lists) AND word2 NOT IN (SELECT word FROM stop_lists)),
target AS (SELECT word2 FROM kept GROUP BY word2 ORDER BY count(*) DESC, word2 LIMIT 1)
SELECT speaker, word1 AS neighbour, count(*) AS n FROM kept WHERE word2 = (SELECT word2 FROM target) GROUP BY ALL
