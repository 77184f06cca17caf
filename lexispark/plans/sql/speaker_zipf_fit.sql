-- Pooled least-squares fit of log10(tf) on log10(rank) over ranks 11..499 of all speakers.
WITH toks AS (SELECT speaker, unnest(regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word
         FROM call_transcripts WHERE speaker IS NOT NULL),
counts AS (SELECT speaker, word, count(*) AS n FROM toks GROUP BY ALL),
r AS (SELECT n / sum(n) OVER (PARTITION BY speaker) AS tf,
             row_number() OVER (PARTITION BY speaker ORDER BY n DESC, word COLLATE "C") AS rank FROM counts),
pts AS (SELECT log10(rank) AS x, log10(tf) AS y FROM r WHERE rank > 10 AND rank < 500)
SELECT count(*) AS points,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope
FROM pts
