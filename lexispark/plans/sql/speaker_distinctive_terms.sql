-- Top 15 words per speaker by tf-idf, stop words kept, ties kept.
WITH toks AS (SELECT speaker, unnest(regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word
         FROM call_transcripts WHERE speaker IS NOT NULL),
counts AS (SELECT speaker, word, count(*) AS n FROM toks GROUP BY ALL),
w AS (SELECT speaker, word, n, n / sum(n) OVER (PARTITION BY speaker) AS tf,
             ln((SELECT count(DISTINCT speaker) FROM counts) / count(*) OVER (PARTITION BY word)) AS idf FROM counts)
SELECT speaker, word, n, tf, idf, tf * idf AS tf_idf
FROM (SELECT *, rank() OVER (PARTITION BY speaker ORDER BY tf * idf DESC) AS rk FROM w) WHERE rk <= 15
