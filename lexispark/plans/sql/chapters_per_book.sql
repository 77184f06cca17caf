-- Chapter segments per book: join non-null lines with newlines, split on headings, drop empty pieces.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
books AS (SELECT book_id, string_agg(text, chr(10) ORDER BY line_no) AS t FROM lines WHERE text IS NOT NULL GROUP BY book_id)
SELECT book_id, len(list_filter(regexp_split_to_array(t, 'Chapter|CHAPTER [0-9IVXLC]'), lambda x: x <> ''))::BIGINT AS chapters
FROM books
