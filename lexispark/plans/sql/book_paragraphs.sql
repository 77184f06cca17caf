-- Paragraphs: runs of non-blank lines per book.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
flagged AS (SELECT *, (text IS NULL OR regexp_matches(text, '^\s*$')) AS blank FROM lines),
runs AS (SELECT *, sum(CASE WHEN blank THEN 1 ELSE 0 END) OVER (PARTITION BY book_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM flagged),
paras AS (SELECT book_id, grp, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS n_lines,
                 sum(len(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+'))) AS n_words
          FROM runs WHERE NOT blank GROUP BY book_id, grp)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY grp) AS paragraph, first_line, last_line, n_lines, n_words::BIGINT AS n_words
FROM paras
