-- Per-speaker word frequencies up to 0.0009 in 30 equal bins: distinct words per bin.
WITH toks AS (SELECT speaker, unnest(regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM call_transcripts WHERE speaker IS NOT NULL),
c AS (SELECT speaker, word, count(*) AS n FROM toks GROUP BY ALL),
t AS (SELECT speaker, word, n, sum(n) OVER (PARTITION BY speaker) AS total FROM c)
SELECT speaker, least((n * 300000) // (total * 9) + 1, 30)::INTEGER AS bin, count(*) AS words FROM t WHERE n * 10000 <= total * 9 GROUP BY ALL
