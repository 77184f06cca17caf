-- Non-stop-word trigrams over all earnings calls with their counts.
WITH arr AS (SELECT regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS w FROM call_transcripts),
tg AS (SELECT w[i] AS word1, w[i + 1] AS word2, w[i + 2] AS word3 FROM (SELECT w, unnest(generate_series(1, len(w) - 2)) AS i FROM arr WHERE len(w) >= 3))
SELECT word1, word2, word3, count(*) AS n FROM tg
WHERE word1 NOT IN (SELECT word FROM stop_lists) AND word2 NOT IN (SELECT word FROM stop_lists) AND word3 NOT IN (SELECT word FROM stop_lists)
GROUP BY ALL
