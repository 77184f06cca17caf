-- tf-idf of every non-stop word of every wire story, with its places.
WITH toks AS (SELECT story_id, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM wire_stories),
kept AS (SELECT * FROM toks WHERE word NOT IN (SELECT word FROM stop_lists)),
counts AS (SELECT story_id, word, count(*) AS n FROM kept GROUP BY ALL),
w AS (SELECT story_id, word, n, n / sum(n) OVER (PARTITION BY story_id) AS tf,
             ln((SELECT count(DISTINCT story_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS idf FROM counts)
SELECT w.story_id, word, n, tf, idf, tf * idf AS tf_idf, s.places FROM w JOIN wire_stories s USING (story_id)
