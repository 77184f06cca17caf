-- Pooled least-squares fit of log10(tf) on log10(rank) over middle ranks.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
toks AS (SELECT book_id, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM lines),
counts AS (SELECT book_id, word, count(*) AS n FROM toks GROUP BY ALL),
ranks AS (SELECT row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word ASC) AS rank,
                 n / sum(n) OVER (PARTITION BY book_id) AS tf FROM counts),
pts AS (SELECT log10(rank) AS x, log10(tf) AS y FROM ranks WHERE rank > 10 AND rank < 500)
SELECT count(*) AS points,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope
FROM pts
