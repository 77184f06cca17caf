-- Every use of four negating words in all books, with five words on either side.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
w AS (SELECT book_id, line_no, regexp_extract_all(lower(coalesce(text, '')), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+') AS ws FROM lines),
s AS (SELECT *, sum(len(ws)) OVER (PARTITION BY book_id ORDER BY line_no) - len(ws) AS start FROM w),
t AS (SELECT book_id, line_no, (start + unnest(range(1, len(ws) + 1)))::BIGINT AS position, unnest(ws) AS word FROM s),
c AS (SELECT *, array_to_string(list(word) OVER (PARTITION BY book_id ORDER BY position ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), ' ') AS before,
  array_to_string(list(word) OVER (PARTITION BY book_id ORDER BY position ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), ' ') AS after FROM t)
SELECT book_id, position, line_no, coalesce(before, '') AS before, word, coalesce(after, '') AS after FROM c WHERE word IN ('not', 'no', 'never', 'without')
