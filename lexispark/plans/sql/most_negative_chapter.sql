-- Per book, the chapter with the largest share of negative words, front matter left out.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
ch AS (SELECT book_id, text,
              sum(CASE WHEN regexp_matches(text, '^[cC][hH][aA][pP][tT][eE][rR] [0-9ivxlcIVXLC]') THEN 1 ELSE 0 END)
                OVER (PARTITION BY book_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS chapter
       FROM lines),
toks AS (SELECT book_id, chapter, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM ch WHERE chapter > 0),
neg AS (SELECT DISTINCT word FROM lexicon_words WHERE lexicon = 'binary' AND sentiment = 'negative'),
per AS (SELECT book_id, chapter, count(neg.word) AS negativewords, count(*) AS words
        FROM toks LEFT JOIN neg USING (word) GROUP BY book_id, chapter)
SELECT book_id, chapter, negativewords, words, negativewords / words AS ratio
FROM (SELECT *, rank() OVER (PARTITION BY book_id ORDER BY negativewords / words DESC) AS rk FROM per) WHERE rk = 1
