-- Non-stop words of all calls used more than 1000 times.
WITH toks AS (SELECT unnest(regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM call_transcripts)
SELECT word, count(*) AS n FROM toks WHERE word NOT IN (SELECT word FROM stop_lists) GROUP BY word HAVING count(*) > 1000
