-- Section sentiment under three lexicons, stacked by method.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines), num AS (SELECT book_id, line_no, text, row_number() OVER (PARTITION BY book_id ORDER BY line_no) AS linenumber FROM lines), secw AS (SELECT book_id, (linenumber // 80)::BIGINT AS section, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM num),
lex AS (
  SELECT DISTINCT 'scored' AS method, word, value AS weight FROM lexicon_words WHERE lexicon = 'scored'
  UNION ALL
  SELECT * FROM (SELECT DISTINCT lexicon AS method, word, CASE WHEN sentiment = 'positive' THEN 1 ELSE -1 END AS weight
                 FROM lexicon_words WHERE lexicon IN ('binary', 'emotions') AND sentiment IN ('positive', 'negative')))
SELECT method, book_id, section, sum(weight)::BIGINT AS sentiment FROM secw JOIN lex USING (word) GROUP BY method, book_id, section
