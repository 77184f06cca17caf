-- Distinct catalogued lines numbered within their book, with running chapter count.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
known AS (SELECT l.*, c.title, c.author, c.language FROM lines l JOIN book_catalog c USING (book_id))
SELECT book_id, line_no,
       row_number() OVER (PARTITION BY book_id ORDER BY line_no) AS linenumber,
       sum(CASE WHEN regexp_matches(text, '^[cC][hH][aA][pP][tT][eE][rR] [0-9ivxlcIVXLC]') THEN 1 ELSE 0 END)
           OVER (PARTITION BY book_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS chapter,
       title, author, language, text
FROM known
