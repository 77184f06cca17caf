-- Word counts per book with the book's total and term frequency.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
toks AS (SELECT book_id, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM lines),
counts AS (SELECT book_id, word, count(*) AS n FROM toks GROUP BY ALL)
SELECT book_id, word, n, sum(n) OVER (PARTITION BY book_id)::BIGINT AS total,
       n / sum(n) OVER (PARTITION BY book_id) AS tf
FROM counts
