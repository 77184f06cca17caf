-- Every character of each book, with its code point, occurrences and lines.
WITH l AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
c AS (SELECT book_id, line_no, unnest(regexp_extract_all(text, '(?s).')) AS character FROM l)
SELECT book_id, character, unicode(character)::INTEGER AS code_point, count(*) AS n, count(DISTINCT line_no) AS n_lines FROM c GROUP BY book_id, character
