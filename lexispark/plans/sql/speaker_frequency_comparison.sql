-- Word shares of the 2nd and 3rd busiest speakers beside the busiest speaker's, with the gap.
WITH sp AS (SELECT speaker, row_number() OVER (ORDER BY count(*) DESC, speaker ASC) AS k
            FROM call_transcripts WHERE speaker IS NOT NULL GROUP BY speaker ORDER BY count(*) DESC, speaker ASC LIMIT 3),
toks AS (SELECT speaker, unnest(regexp_extract_all(lower(aggregated_text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word
         FROM call_transcripts WHERE speaker IN (SELECT speaker FROM sp)),
kept AS (SELECT speaker, regexp_extract(word, '[a-z'']+') AS word FROM toks WHERE word NOT IN (SELECT word FROM stop_lists)),
norm AS (SELECT speaker, nullif(word, '') AS word FROM kept),
c AS (SELECT speaker, word, count(*) AS n FROM norm GROUP BY ALL),
s AS (SELECT speaker, word, n / sum(n) OVER (PARTITION BY speaker) AS share FROM c),
base AS (SELECT word, share AS baseline_share FROM s WHERE speaker = (SELECT speaker FROM sp WHERE k = 1)),
grid AS (SELECT v.word, o.speaker FROM (SELECT DISTINCT word FROM s) v, (SELECT speaker FROM sp WHERE k > 1) o)
SELECT g.word, g.speaker, s.share, b.baseline_share, abs(b.baseline_share - s.share) AS gap
FROM grid g LEFT JOIN s ON s.speaker = g.speaker AND s.word IS NOT DISTINCT FROM g.word
LEFT JOIN base b ON b.word IS NOT DISTINCT FROM g.word
