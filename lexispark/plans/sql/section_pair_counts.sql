-- Sections of book 7 holding both words, for every ordered pair that meets.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines), num AS (SELECT line_no, text, row_number() OVER (ORDER BY line_no) AS linenumber FROM lines WHERE book_id = 7),
toks AS (SELECT (linenumber // 10)::BIGINT AS section, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM num),
st AS (SELECT * FROM toks WHERE section > 0 AND word NOT IN (SELECT word FROM stop_lists)),
pres AS (SELECT DISTINCT section, word FROM st)
SELECT a.word AS item1, b.word AS item2, count(*) AS n FROM pres a JOIN pres b ON a.section = b.section AND a.word <> b.word GROUP BY ALL
