-- Bigram edges seen more than 400 times in calls of 2019-03-01..2021-04-01 with 25..5400 words.
WITH calls AS (SELECT aggregated_text FROM call_transcripts
               WHERE TRY_CAST(call_date AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2021-04-01'
                 AND regexp_matches(call_date, '^\d{4}-\d{2}-\d{2}$') AND wc BETWEEN 25 AND 5400),
arr AS (SELECT regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS w FROM calls),
bg AS (SELECT w[i] AS word1, w[i + 1] AS word2 FROM (SELECT w, unnest(generate_series(1, len(w) - 1)) AS i FROM arr WHERE len(w) >= 2))
SELECT word1, word2, count(*) AS n FROM bg
WHERE word1 NOT IN (SELECT word FROM stop_lists) AND word2 NOT IN (SELECT word FROM stop_lists)
GROUP BY ALL HAVING count(*) > 400
