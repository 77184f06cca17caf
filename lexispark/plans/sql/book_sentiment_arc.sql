-- Binary-lexicon positive, negative and net matches per 80-line section of every book.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines), num AS (SELECT book_id, line_no, text, row_number() OVER (PARTITION BY book_id ORDER BY line_no) AS linenumber FROM lines), secw AS (SELECT book_id, (linenumber // 80)::BIGINT AS section, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM num),
lex AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'binary')
SELECT book_id, section,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'positive') - count(*) FILTER (WHERE sentiment = 'negative') AS sentiment
FROM secw JOIN lex USING (word)
GROUP BY book_id, section
