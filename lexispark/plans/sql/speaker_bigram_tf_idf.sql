-- Top 15 non-stop-word bigrams per speaker by tf-idf, ties kept.
WITH arr AS (SELECT speaker, regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS w
        FROM call_transcripts WHERE speaker IS NOT NULL),
bg AS (SELECT speaker, w[i] AS word1, w[i + 1] AS word2 FROM (SELECT speaker, w, unnest(generate_series(1, len(w) - 1)) AS i FROM arr WHERE len(w) >= 2)),
kept AS (SELECT speaker, word1 || ' ' || word2 AS bigram FROM bg
         WHERE word1 NOT IN (SELECT word FROM stop_lists) AND word2 NOT IN (SELECT word FROM stop_lists)),
counts AS (SELECT speaker, bigram, count(*) AS n FROM kept GROUP BY ALL),
w AS (SELECT speaker, bigram, n, n / sum(n) OVER (PARTITION BY speaker) AS tf,
             ln((SELECT count(DISTINCT speaker) FROM counts) / count(*) OVER (PARTITION BY bigram)) AS idf FROM counts)
SELECT speaker, bigram, n, tf, idf, tf * idf AS tf_idf
FROM (SELECT *, rank() OVER (PARTITION BY speaker ORDER BY tf * idf DESC) AS rk FROM w) WHERE rk <= 15
