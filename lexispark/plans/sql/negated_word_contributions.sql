-- Scored words right after not, no, never or without, by absolute contribution.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
arr AS (SELECT regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS w FROM lines),
bg AS (SELECT w[i] AS word1, w[i + 1] AS word2 FROM (SELECT w, unnest(generate_series(1, len(w) - 1)) AS i FROM arr WHERE len(w) >= 2)),
lex AS (SELECT DISTINCT word AS word2, value FROM lexicon_words WHERE lexicon = 'scored'),
c AS (SELECT word1, word2, value, count(*) AS n FROM bg JOIN lex USING (word2)
      WHERE word1 IN ('not', 'no', 'never', 'without') GROUP BY ALL)
SELECT word1, word2, value::INTEGER AS value, n, (n * value)::BIGINT AS contribution
FROM c ORDER BY abs(n * value) DESC, word1, word2 LIMIT 20
