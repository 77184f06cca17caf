-- Edges between words of book 7 whose section-presence correlation exceeds 0.15.
WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines), num AS (SELECT line_no, text, row_number() OVER (ORDER BY line_no) AS linenumber FROM lines WHERE book_id = 7),
toks AS (SELECT (linenumber // 10)::BIGINT AS section, unnest(regexp_extract_all(lower(text), '(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+')) AS word FROM num),
st AS (SELECT * FROM toks WHERE section > 0 AND word NOT IN (SELECT word FROM stop_lists)),
pres AS (SELECT DISTINCT section, word FROM st), kw AS (SELECT word FROM st GROUP BY word HAVING count(*) >= 20),
kp AS (SELECT * FROM pres WHERE word IN (SELECT word FROM kw)),
nn AS (SELECT count(DISTINCT section)::DOUBLE AS n FROM kp),
sz AS (SELECT word, count(*)::DOUBLE AS s FROM kp GROUP BY word),
met AS (SELECT a.word AS item1, b.word AS item2, count(*)::DOUBLE AS n11 FROM kp a JOIN kp b ON a.section = b.section AND a.word <> b.word GROUP BY ALL),
pairs AS (SELECT x.word AS item1, y.word AS item2, x.s AS a, y.s AS b FROM sz x, sz y WHERE x.word <> y.word),
corr AS (SELECT p.item1, p.item2,
                CASE WHEN a * ((SELECT n FROM nn) - a) * b * ((SELECT n FROM nn) - b) <> 0 THEN
                  ((SELECT n FROM nn) * coalesce(m.n11, 0) - a * b) / sqrt(a * ((SELECT n FROM nn) - a) * b * ((SELECT n FROM nn) - b)) END AS correlation
         FROM pairs p LEFT JOIN met m USING (item1, item2))
SELECT item1, item2, correlation FROM corr WHERE correlation > 0.15
