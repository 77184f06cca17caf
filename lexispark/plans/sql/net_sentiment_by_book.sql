-- Binary-lexicon positive, negative and net word counts per book.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
toks AS (SELECT book_id, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM lines),
lex AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'binary')
SELECT book_id,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'positive') - count(*) FILTER (WHERE sentiment = 'negative') AS sentiment
FROM toks JOIN lex USING (word) GROUP BY book_id
