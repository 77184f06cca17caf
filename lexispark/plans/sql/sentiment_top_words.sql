-- The 10 words contributing most to each binary sentiment over all books, ties kept.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
toks AS (SELECT unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM lines),
lex AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'binary'),
c AS (SELECT sentiment, word, count(*) AS n FROM toks JOIN lex USING (word) GROUP BY ALL)
SELECT sentiment, word, n FROM (SELECT *, rank() OVER (PARTITION BY sentiment ORDER BY n DESC) AS rk FROM c) WHERE rk <= 10
