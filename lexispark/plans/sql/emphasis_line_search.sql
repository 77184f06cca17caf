-- Distinct raw lines containing a lower-case word wrapped in underscores.
SELECT DISTINCT book_id, line_no, text FROM book_lines WHERE regexp_matches(text, '_[a-z]+_')
